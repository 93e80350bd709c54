"""Incremental table maintenance on plain Parquet folders.

Parquet has no primary key and no multi-table commit, so maintenance is
expressed with joins and appends: insert-if-absent is a left anti join on
the key followed by an append of the materialised new rows; additive schema
evolution appends files with the wider schema and reads the folder with
schema merging; a full refresh overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicentre.operators.dedupe import new_rows
from epicentre.session import cut_lineage


def insert_if_absent(spark: SparkSession, candidates: DataFrame, target: str, key: str,
                     existing: DataFrame | None = None) -> DataFrame:
    """Append candidates whose key the target lacks; return the appended rows.

    ``existing`` defaults to the target's own rows.  Null keys never match,
    so such candidates are always appended.
    """
    if existing is None:
        existing = spark.read.parquet(target)
    fresh = cut_lineage(new_rows(candidates, existing.select(key), key))
    fresh.write.mode("append").parquet(target)
    return fresh


def append_widening(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Append a batch that may add columns; read the widened table back.

    Existing columns keep their order and types (a type change fails the
    read), new columns follow them, and rows lacking a column read as null.
    """
    before = spark.read.parquet(target).columns
    batch.write.mode("append").parquet(target)
    merged = spark.read.option("mergeSchema", "true").parquet(target)
    extra = [c for c in merged.columns if c not in before]
    return merged.select(*[F.col(c) for c in before + extra])


def full_refresh(df: DataFrame, target: str) -> None:
    """Replace the target's contents with ``df``."""
    df.write.mode("overwrite").parquet(target)
