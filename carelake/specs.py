"""SQL specifications: plain DuckDB queries that define each job's expected output.

Specs are stored next to the job code, and the tests compare their results. A spec declares its
dependencies with directives such as `-- uses: valid_claims, valid_patients AS people`.
"""

from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def _load_specs() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_spec(name: str) -> bool:
    return name in _load_specs()


def spec_sql(name: str) -> str:
    """Return a spec's SQL with dependencies as CTEs. Feed tables must be registered by name."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _resolve_dependencies(name).items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_specs()[name]})"
        if ctes
        else _load_specs()[name]
    )


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a spec's transitive dependencies by alias or name, in topological order."""
    dependencies = {}
    for line in _load_specs()[name].splitlines():
        if line.startswith(USES_DIRECTIVE):
            for entry in line.removeprefix(USES_DIRECTIVE).split(","):
                dep, _, alias = entry.strip().partition(" AS ")
                dependencies |= _resolve_dependencies(dep) | {
                    alias or dep: _load_specs()[dep]
                }
    return dependencies
