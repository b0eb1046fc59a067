"""PII detection patterns and name lists, exposed as Spark SQL expressions."""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)


class EntityPattern(NamedTuple):
    """Regexes for one kind of PII: a `context` prefix to preserve, then the sensitive `value`."""

    kind: str
    context: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_EMAIL_LOCAL_CHAR = r"[\p{LC}\p{M}\p{N}._%+-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"
_SECRET_NAMES = (
    "api[_-]?key|access[_-]?key|secret[_-]?key|secret|token|password|passwd|pwd"
)
_COUNTRY_CODE = r"\+(?:\d{1,3}[ .-]|[17]|\d\d)"
_NOT_YEARS_LOOKAHEAD = r"(?!(?:(?:19|20)\d\d[ -]){3})"
_NOT_IN_NUMBER = r"(?<!\d[.-])"
_NUMBER_ENDS = r"(?![.-]?\d)"

# If several patterns match at the same position, the first one takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@(?:{_DOMAIN_LABEL}\.){{1,12}}\p{{LC}}{{2,}}+",
    ),
    EntityPattern(
        "secret",
        rf"""(?i:{_SECRET_NAMES})["']? {{0,3}}[:=] {{0,3}}["']""",
        r"""(?=[^\s"']*?[\p{L}\d])[^\s"']{6,}+""",
    ),
    EntityPattern(
        "secret",
        rf"(?:(?i:{_SECRET_NAMES}) {{0,3}}[:=] {{0,3}}|Bearer )",
        r"(?=[\w+/.-]{0,64}\d)[\w+/.-]{7,}[\w+/]",
    ),
    EntityPattern("secret", "(?:AKIA|ASIA)", "[A-Z0-9]{16,}+"),
    EntityPattern(
        "secret",
        "(?:gh[pousr]_|xox[abpr]-|sk[_-](?:live_|test_)?|AIza)",
        r"[\w-]{20,}+",
    ),
    EntityPattern(
        "iban",
        "",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?(?!\w)",
    ),
    EntityPattern("ipv4", "", rf"{_NOT_IN_NUMBER}{_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"),
    EntityPattern("device", "", rf"{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{7}}(?!\w)"),
    EntityPattern(
        "device",
        "",
        rf"{_HEX}{{4}}(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}}(?!\w)",
    ),
    EntityPattern("device", "", rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}(?!\w)"),
    EntityPattern("card", "", rf"{_NOT_IN_NUMBER}\d{{14,19}}{_NUMBER_ENDS}"),
    EntityPattern(
        "card",
        "",
        _NOT_YEARS_LOOKAHEAD
        + r"\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d{4}|\d{6}[ -]\d{5})(?!\d)",
    ),
    EntityPattern(
        "national_id", "", rf"{_NOT_IN_NUMBER}\d{{3}}-\d{{2}}-\d{{4}}{_NUMBER_ENDS}"
    ),
    EntityPattern(
        "phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    ),
    EntityPattern(
        "phone", _COUNTRY_CODE, rf"\(?\d(?:\)?[ .-]?\d){{6,12}}{_NUMBER_ENDS}"
    ),
)

# Common given names by script and gender, used both for detection and as surrogate values.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amelia Ana Anna Barbara Camille Carmen Charlotte Claire Elena
        Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda
        Lisa Lucía Margaret Maria Marie María Mary Monika Nancy Olivia Patricia Priya Sabine Sarah
        Sofia Sophie Susan Ursula""",
    (
        "Latin",
        "male",
    ): """Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David François
        George Hans Henry Jacques James Javier Jean John Joseph José Juan Jürgen Kevin Klaus Luis
        Manuel Matthew Michael Miguel Mohammed Pablo Paul Peter Pierre Richard Robert Stefan Steven
        Thomas William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Павел Пётр Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος",
}

# Honorifics, keyed by the gender they imply.
TITLES = {
    "female": r"(?:Mrs|Ms|Mme|Sra)\.?|Miss|Frau|Madame|Señora|[Гг]оспожа|[Κκ]υρία",
    "male": r"(?:Mr|Sr)\.?|Herrn?|Monsieur|Señor|[Гг]осподин|[Κκ]ύριος",
    "either": r"(?:Dr|Prof)\.?",
}

# Uncased letters don't count as word characters, since some of those scripts don't use spaces.
_WORD_START = r"(?<![\p{LC}\p{N}])"
_WORD_END = r"(?![\p{LC}\p{N}])"
_NAME = rf"(?:O'|Ma?c)?\p{{Lu}}\p{{Ll}}++(?:-\p{{Lu}}\p{{Ll}}++)?{_WORD_END}"
_ANY_TITLE = "|".join(TITLES.values())
_IDENTIFIER = "|".join(context + value for _, context, value in ENTITY_PATTERNS)

# Fast path: this matches most words but never a mention, so they can skip the entity patterns.
_PLAIN_WORD = r"\p{Ll}++[.,]?\s[^\s:=]"


def get_given_names(gender: str) -> list[str]:
    name_lists = (
        names
        for (_, name_gender), names in GIVEN_NAMES.items()
        if name_gender == gender
    )
    return [name for names in name_lists for name in names.split()]


def extract_person_names(text: Column) -> Column:
    """Extract distinct person names that start with a title or known given name, one per line."""
    given_name = "|".join(
        map(re.escape, get_given_names("female") + get_given_names("male"))
    )
    name = rf"(?!(?:{_ANY_TITLE}) ){_NAME}"
    titled_name = rf"(?:(?:{_ANY_TITLE}) ){{1,3}}{name}(?: {name})?"
    # Check that the next word is capitalized first, so most words skip the title and name lists.
    prefix = rf"{_WORD_START}(?=\p{{L}}{{2,10}}+\.? \p{{Lu}})"
    pattern = rf"{prefix}(?:{titled_name}|(?:(?:{given_name}) ){{1,2}}{name})"
    return array_join(array_distinct(regexp_extract_all(text, lit(pattern), 0)), "\n")


def build_mention_pattern(person_names: Column) -> Column:
    """Build a regex for all PII mentions, including any occurrence of a name in `person_names`."""
    name_parts = regexp_extract_all(
        person_names, lit(rf"(?!(?:{_ANY_TITLE}) ){_NAME}"), 0
    )
    # Sort descending so that a hyphenated name is tried before its prefix.
    name_parts = array_join(sort_array(array_distinct(name_parts), asc=False), "|")
    name_pattern = when(
        person_names != "", concat(lit("|(?:"), name_parts, lit(f"){_WORD_END}"))
    )
    prefix = rf"{_WORD_START}(?!{_PLAIN_WORD})(?:{_IDENTIFIER}"
    return concat_ws("", lit(prefix), name_pattern, lit(")"))


def parse_mention(mention: Column, person_names: Column) -> Column:
    """Classify a mention, returning a struct of its `kind` and `context` prefix."""

    def build_entity(kind: str, context: Column | None = None) -> Column:
        context = lit("") if context is None else context
        return struct(lit(kind).alias("kind"), context.alias("context"))

    cases = []
    for kind, context, value in ENTITY_PATTERNS:
        anchored_pattern = rf"^({context}){value}\z"
        entity = build_entity(kind, regexp_extract(mention, anchored_pattern, 1))
        cases.append(when(mention.rlike(anchored_pattern), entity))
    for gender in ("female", "male"):
        cases.append(
            when(mention.isin(get_given_names(gender)), build_entity(f"{gender}_name"))
        )
    for gender in ("female", "male"):
        titled_name = rf"(?:{TITLES[gender]}) (?:(?:{_ANY_TITLE}) )*+({_NAME}) \p{{Lu}}"
        is_given_name = array_contains(
            regexp_extract_all(person_names, lit(titled_name), 1), mention
        )
        cases.append(when(is_given_name, build_entity(f"{gender}_name")))
    return coalesce(*cases, build_entity("surname"))
