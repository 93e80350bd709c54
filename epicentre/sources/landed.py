"""The landed event table: create, scan ids, append new rows.

A landed table is an optional read-only base plus the rows that loads added.
Those lie in a snapshot table divided by producer run: a load's rows appear all
at once, the state after every earlier run stays readable, and one run can be
taken out again.  A load never updates a stored event.  A missing folder reads
as an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicentre.schema import LANDED_COLUMNS, LANDED_REQUIRED, LANDED_SCHEMA
from epicentre.sources.snapshots import SnapshotTable
from epicentre.sources.tables import path_exists


# Stored beside the landed columns: the producer run that delivered a row, null for other loads.
RUN = "run_day"
STORED_SCHEMA = T.StructType([*LANDED_SCHEMA.fields, T.StructField(RUN, T.DateType())])


@dataclass
class LandedTable:
    """Landed rows: ``target``, the folder of a snapshot table, plus read-only ``base`` folders."""

    target: str
    base: list[str] = field(default_factory=list)

    @property
    def loaded(self) -> SnapshotTable:
        """The rows that loads have added, divided by producer run."""
        return SnapshotTable(self.target, STORED_SCHEMA, divided_by=RUN)

    def read(self, spark: SparkSession, as_of: str | None = None) -> DataFrame:
        """The table now, or as it was right after the last producer run up to day ``as_of``.

        The earlier state holds the base and what those runs inserted, not the
        rows of loads that belong to no run.
        """
        wanted = None if as_of is None else lambda run: run is not None and run <= as_of
        loaded = self.loaded.read(spark, wanted=wanted).select(*LANDED_COLUMNS)
        base = [p for p in self.base if path_exists(spark, p)]
        return spark.read.schema(LANDED_SCHEMA).parquet(*base).unionByName(loaded) if base else loaded

    def ids(self, spark: SparkSession) -> DataFrame:
        """Event ids already stored; only that column is scanned."""
        return self.read(spark).select("event_id")

    def append(self, rows: DataFrame) -> None:
        """Add rows, which become visible all at once; ``run_day`` may name the run of each."""
        self.loaded.append(rows if RUN in rows.columns else rows.withColumn(RUN, F.lit(None).cast("date")))


def create_if_absent(spark: SparkSession, location: str) -> bool:
    """Create an empty typed landed table at ``location`` unless one exists.

    Returns True when it was created.  An existing table and its rows are
    left untouched.
    """
    if path_exists(spark, location):
        return False
    spark.createDataFrame([], LANDED_SCHEMA).write.mode("errorifexists").parquet(location)
    return True


def describe_columns(spark: SparkSession, location: str) -> DataFrame:
    """(position, column_name, data_type, required) of the table at ``location``."""
    schema = spark.read.parquet(location).schema
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.name in LANDED_REQUIRED)
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, required boolean")


def read_ids(spark: SparkSession, location: str) -> DataFrame:
    """Distinct event ids of a stored table; a missing table gives no rows."""
    if not path_exists(spark, location):
        return spark.createDataFrame([], "event_id string")
    return spark.read.parquet(location).select("event_id").distinct()


def jdbc_ids(spark: SparkSession, url: str, table: str, options: dict[str, str]) -> DataFrame:
    """Ids already in a database table; only that column is read."""
    return (spark.read.format("jdbc").option("url", url)
            .option("query", f"SELECT event_id FROM {table}")
            .options(**options).load())


def jdbc_append(rows: DataFrame, url: str, table: str, options: dict[str, str]) -> None:
    """Append rows to a database table; credentials come from ``options``."""
    (rows.select(*LANDED_COLUMNS).write.format("jdbc").option("url", url)
         .option("dbtable", table).options(**options).mode("append").save())


def with_landed_columns(df: DataFrame) -> DataFrame:
    """Project to the 34 landed columns in order."""
    return df.select(*[F.col(c) for c in LANDED_COLUMNS])
