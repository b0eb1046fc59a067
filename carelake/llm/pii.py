"""Pseudonymize PII with keyed surrogates, using only Spark SQL.

Mentions are detected by regex and canonicalized to entities. A keyed hash generates a surrogate of
the same kind, format, script and gender for each entity. A surrogate that collides with a real
value in the corpus, or with another entity's surrogate, is regenerated. As a result, each entity is
replaced consistently within and across documents, and distinct entities remain distinct.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    unhex,
    when,
)

from carelake.functions.hashing import hmac_sha256
from carelake.llm import entities, surrogates
from carelake.llm.frames import broadcast_or_salted_join
from carelake.operators.frames import union_all
from carelake.operators.joins import lookup_join
from carelake.storage.scratch import materialize, scratch_scope

MAX_ATTEMPTS = 64


def replace_personal_data(
    docs_df: DataFrame, secret_key: str, count_as: str | None = None
) -> DataFrame:
    """Replace PII throughout `text` with surrogates, preserving all rows and columns.

    Detects email, IP and MAC addresses; phone, card, account and social security numbers;
    credentials; and names with a title or a known given name. The words of a detected name are also
    matched elsewhere in the same text. Surrogates are deterministic for the same rows and
    `secret_key`. If `count_as` is set, that column is added or overwritten with the mention count.

    Texts without mentions, including null and empty ones, are returned unchanged. No other column
    is scanned. Duplicate rows are kept and get identical texts, and empty input gives empty output.
    """
    if not secret_key:
        raise ValueError("Surrogates need a secret key.")
    text = col("text").cast("string")
    hashed_df = docs_df.select(
        struct("*").alias("row"), text, unhex(sha2(text, 256)).alias("digest")
    )
    with scratch_scope() as scope:
        mentions_df = materialize(_extract_mentions(hashed_df), "mentions")
        replacements_df = scope.keep(
            _collect_replacements(
                mentions_df, build_surrogate_table(mentions_df, secret_key)
            ),
            "edits",
        )
    row_bytes = octet_length(array_join("fills", "")) + 24 * size("fills") + 32
    text_fragments = split("text", entities.build_mention_pattern(col("people")))
    has_mentions = col("fills").isNotNull()
    pseudonymized_text = when(
        has_mentions, surrogates.interleave(text_fragments, col("fills"))
    ).otherwise(text)
    updated_columns = {"text": pseudonymized_text}
    if count_as:
        updated_columns[count_as] = coalesce(array_size("fills"), lit(0))
    output_columns = {
        name: col("row")[name] for name in docs_df.columns
    } | updated_columns
    return (
        broadcast_or_salted_join(
            hashed_df, replacements_df, ["digest"], "left", row_bytes
        )
        .withColumn("people", when(has_mentions, entities.extract_person_names(text)))
        .select(*(column.alias(name) for name, column in output_columns.items()))
    )


def build_surrogate_table(mentions_df: DataFrame, secret_key: str) -> DataFrame:
    """Assign a distinct `surrogate` to each `kind` and canonical `value` in the mentions.

    When entities collide on an unused surrogate, the smallest value gets it and the others retry.
    Only given names, which are not identifying, may map to a value that also occurs in the corpus.
    """
    kind, value = col("kind"), col("value")
    pending_df = materialize(mentions_df.select(kind, value).distinct(), "entities")
    reserved_dfs = [
        pending_df.filter(~kind.endswith("_name")).select(
            kind, value.alias("surrogate")
        )
    ]
    for attempt in range(MAX_ATTEMPTS):
        seed = hmac_sha256(secret_key, concat_ws(":", lit(attempt), kind, value))
        candidates_df = (
            pending_df.withColumn("seed", seed)
            .withColumn(
                "surrogate",
                surrogates.generate_surrogate(
                    secret_key, kind, value, col("seed"), attempt
                ),
            )
            .withColumn(
                "surrogate", surrogates.with_check_digits(kind, col("surrogate"))
            )
        )
        candidates_df = materialize(candidates_df.drop("seed"), "draws")
        deduplicated_df = candidates_df.groupBy(kind, "surrogate").agg(
            F.min(value).alias("value")
        )
        assigned_df = deduplicated_df.join(
            union_all(reserved_dfs), ["kind", "surrogate"], "left_anti"
        )
        reserved_dfs.append(materialize(assigned_df, "surrogates"))
        pending_df = candidates_df.select(kind, value).join(
            reserved_dfs[-1], ["kind", "value"], "left_anti"
        )
        if reserved_dfs[-1].count() == candidates_df.count():
            return union_all(reserved_dfs[1:])
    raise ValueError(
        "The corpus holds too many values of one format to give each a surrogate."
    )


def _extract_mentions(hashed_df: DataFrame) -> DataFrame:
    """Return each mention's text digest, position, kind, context, raw and canonical values."""
    person_names = col("people")
    mention = col("mention")
    matches = regexp_extract_all(
        "text", entities.build_mention_pattern(person_names), 0
    )
    return (
        hashed_df.select(
            "digest", "text", entities.extract_person_names(col("text")).alias("people")
        )
        .select("digest", person_names, posexplode(matches).alias("place", "mention"))
        .select(
            "digest",
            "place",
            mention,
            inline(array(entities.parse_mention(mention, person_names))),
        )
        .withColumn("shown", substr(mention, length("context") + 1))
        .withColumn("value", surrogates.canonicalize(col("kind"), col("shown")))
        .drop("mention")
    )


def _collect_replacements(
    mentions_df: DataFrame, surrogates_df: DataFrame
) -> DataFrame:
    """Collect the ordered replacement strings (`fills`) for each distinct text with mentions."""
    formatted_surrogate = surrogates.apply_mention_format(
        col("kind"), col("shown"), col("surrogate")
    )
    replacement = struct("place", concat("context", formatted_surrogate).alias("fill"))
    return (
        lookup_join(mentions_df, surrogates_df, ["kind", "value"], spread_by=["digest"])
        .groupBy("digest")
        .agg(sort_array(collect_set(replacement))["fill"].alias("fills"))
    )
