"""Schemas and Parquet readers for the four feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.frames import union_all
from carelake.session import with_defaults


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed definition: its Parquet table, landing subfolder and schema.

    The first field is the record id. Stored tables add `delivery_date`, the date on which
    the record's file arrived.
    """

    name: str
    table: str
    folder: str
    fields: dict[str, str]

    @property
    def id_column(self) -> str:
        return next(iter(self.fields))

    @property
    def header(self) -> str:
        return ",".join(self.fields)

    @property
    def stored_fields(self) -> dict[str, str]:
        return self.fields | {"delivery_date": "date"}

    @property
    def stored_schema(self) -> str:
        return ", ".join(
            f"{name} {dtype}" for name, dtype in self.stored_fields.items()
        )

    def table_path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.table}.parquet"


PATIENTS = Feed(
    name="patients",
    table="patients",
    folder="raw-data/patients",
    fields={
        "patient_id": "string",
        "first_name": "string",
        "last_name": "string",
        "age": "int",
        "gender": "string",
        "city": "string",
        "state": "string",
    },
)
CLAIMS = Feed(
    name="claims",
    table="insurance_claims",
    folder="raw-data/claims",
    fields={
        "claim_id": "string",
        "patient_id": "string",
        "claim_amount": "double",
        "claim_date": "date",
        "claim_status": "string",
    },
)
PROCEDURES = Feed(
    name="procedures",
    table="medical_procedures",
    folder="raw-data/procedures",
    fields={
        "procedure_id": "string",
        "patient_id": "string",
        "procedure_code": "string",
        "procedure_name": "string",
        "procedure_date": "date",
    },
)
PROBLEM_LIST = Feed(
    name="problem_list",
    table="problematic_patients",
    folder="raw-data-quality",
    fields={
        "patient_id": "string",
        "issue_type": "string",
        "issue_description": "string",
    },
)
ALL_FEEDS = (PATIENTS, CLAIMS, PROCEDURES, PROBLEM_LIST)


class Feeds:
    """The raw DataFrames of the four feeds, each loaded lazily on first access."""

    def __init__(self, open_feed: Callable[[Feed], DataFrame]):
        self._open_feed = cache(open_feed)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._open_feed(feed)

    @property
    def patients(self) -> DataFrame:
        return self[PATIENTS]

    @property
    def claims(self) -> DataFrame:
        return self[CLAIMS]

    @property
    def procedures(self) -> DataFrame:
        return self[PROCEDURES]

    @property
    def problem_list(self) -> DataFrame:
        return self[PROBLEM_LIST]

    @property
    def are_dated(self) -> bool:
        """Whether the feeds have a `delivery_date` column. Feeds read directly from CSV do not."""
        return "delivery_date" in self.patients.columns

    def last_delivery(self) -> date:
        delivery_dates = union_all(
            self[feed].select("delivery_date") for feed in ALL_FEEDS
        )
        return delivery_dates.agg(F.max("delivery_date")).first()[0] or date.min

    def delivered_through(self, cutoff: date) -> Feeds:
        """Filter the feeds to rows delivered on or before `cutoff`."""
        return Feeds(
            lambda feed: self[feed].filter(f"delivery_date <= DATE '{cutoff}'")
        )

    def delivered_after(self, cutoff: date) -> Feeds:
        """Filter the feeds to rows delivered after `cutoff`."""
        return Feeds(lambda feed: self[feed].filter(f"delivery_date > DATE '{cutoff}'"))

    def replacing(self, replacements: dict[Feed, DataFrame]) -> Feeds:
        """Return a copy with the DataFrames of the given feeds replaced."""
        return Feeds(
            lambda feed: replacements[feed] if feed in replacements else self[feed]
        )


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the feeds stored as `<table>.parquet` in `data_dir`."""
    with_defaults(spark)

    def read_feed(feed: Feed) -> DataFrame:
        df = spark.read.schema(feed.stored_schema).parquet(feed.table_path(data_dir))
        return df.select(*feed.stored_fields)

    return Feeds(read_feed)
