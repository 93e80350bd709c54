"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicentre.session import stored


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2, ... within each value of ``group``, in ``order``.

    Sorted by group and order over all tasks, even a hot group is dealt to
    several.  Within a task the rows of a group follow each other without
    gaps, so their numbers need only a base from a small table with one row
    per group and task.
    """
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).select(
        "*", F.spark_partition_id().alias("__task"), F.monotonically_increasing_id().alias("__place")), "placed-rows")
    sizes = placed.groupBy(group, "__task").agg(F.count(F.lit(1)).alias("__n"), F.min("__place").alias("__first"))
    earlier = Window.partitionBy(group).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(group, "__task", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__base"))
    return placed.join(F.broadcast(bases), [group, "__task"]).select(
        *rows.columns, (F.col("__base") + F.col("__place")).alias(name))
