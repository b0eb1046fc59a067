"""Patient address history (SCD Type 2) for point-in-time geography lookups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, row_number, struct

from carelake.functions.ordering import nulls_last
from carelake.quality.cleaning import clean_patients
from carelake.quality.rules import get_excluded_ids
from carelake.settings import CUTOFF
from carelake.sources.feeds import Feeds, read_feeds
from carelake.storage.increments import KeyedTable
from carelake.storage.lake import Lake, Table
from carelake.storage.scratch import materialize, scratch_scope

ADDRESS_HISTORY = Table(
    "address_history",
    "processed-data/address-history",
    {
        "patient_id": "string",
        "version_no": "int",
        "city": "string",
        "state": "string",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
    },
)


def address_history_table(lake: Lake) -> KeyedTable:
    """Return the address history table. Each merge appends the affected patients' versions."""
    return KeyedTable(lake, ADDRESS_HISTORY, ["patient_id", "version_no"])


def load_addresses(lake: Lake, feeds: Feeds) -> None:
    """Overwrite the table with the address history of the patients in `feeds`."""
    address_history_table(lake).replace(
        build_address_versions(
            extract_address_observations(feeds.patients, feeds.problem_list)
        )
    )


def merge_addresses(lake: Lake, feeds: Feeds, after: date) -> None:
    """Merge new addresses and patient exclusions delivered later than `after`.

    Each stored version is treated as an observation on its `valid_from` date, and the affected
    patients' versions are rebuilt, so the merge is idempotent. All versions of a patient on the
    problem list are deleted.
    """
    history = address_history_table(lake)
    new_feeds = feeds.delivered_after(after)
    incoming = extract_address_observations(new_feeds.patients, feeds.problem_list)
    excluded_ids = get_excluded_ids(new_feeds.problem_list)
    with scratch_scope():
        affected_ids = materialize(
            incoming.select("patient_id").union(excluded_ids).distinct(), "keys"
        )
        existing = materialize(
            history.read().join(affected_ids, "patient_id", "left_semi"), "known"
        )
        retained = existing.join(excluded_ids, "patient_id", "left_anti").select(
            *incoming.columns
        )
        updated = materialize(
            build_address_versions(retained.union(incoming)), "revised"
        )
        history.upsert(
            updated,
            history.next_batch(),
            existing.join(updated, history.key, "left_anti"),
        )


def extract_address_observations(
    patients: DataFrame, problem_list: DataFrame
) -> DataFrame:
    """Return the address from each cleaned patient row, with its delivery date as `valid_from`."""
    return clean_patients(patients, problem_list).selectExpr(
        "patient_id", "city", "state", "delivery_date AS valid_from"
    )


def build_address_versions(observations: DataFrame) -> DataFrame:
    """Build one version per address change; same-day conflicts resolve to the minimum address.

    Window partitions hold one row per patient and day, so the date range bounds their size.
    """
    daily = observations.groupBy("patient_id", "valid_from").agg(
        F.min(struct(*nulls_last("state", "city"))).alias("address")
    )
    patient_window = Window.partitionBy("patient_id").orderBy("valid_from")
    changes = daily.withColumn("previous", lag("address").over(patient_window)).filter(
        "address IS DISTINCT FROM previous"
    )
    valid_to = lead("valid_from").over(patient_window)
    return changes.select(
        "patient_id",
        row_number().over(patient_window).alias("version_no"),
        "address.city",
        "address.state",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def patient_address_history(
    spark: SparkSession, data_dir: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Load addresses up to the cutoff, merge later deliveries and return the history."""
    lake = Lake(spark, target)
    feeds = read_feeds(spark, data_dir)
    load_addresses(lake, feeds.delivered_through(cutoff))
    merge_addresses(lake, feeds, cutoff)
    return address_history_table(lake).read()
