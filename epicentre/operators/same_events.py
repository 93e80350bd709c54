"""Group rows that report the same event under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicentre.operators.components import connected_components
from epicentre.session import stored


def same_events(rows: DataFrame, id_col: str = "event_id", ids_col: str = "ids") -> DataFrame:
    """(event_id, group_id, group_size) for every row.

    ``ids_col`` lists ids separated by commas; empty parts and null list
    nothing.  Rows that share an id, their own or a listed one, report the
    same event, and so do rows linked through others.  ``group_id`` is the
    smallest id of the rows of a group, and ``group_size`` counts them.  Every
    row adds one link for each id it lists, however many other rows list the
    same one.  A row without an id is a group of its own.
    """
    own = stored(rows.select(F.col(id_col).alias("event_id"), F.col(ids_col).alias("ids")), "listed-ids")
    links = own.select(F.col("event_id").alias("a"), F.explode(F.split("ids", ",")).alias("b")).where(F.col("b") != "")
    groups = stored(connected_components(links).withColumnRenamed("node", "event_id"), "id-groups")
    member = own.select("event_id").join(groups, "event_id", "left").withColumn(
        "component", F.coalesce("component", "event_id"))
    # The smallest id of a component may be one that no row has as its own.
    sizes = member.where(F.col("event_id").isNotNull()).groupBy("component").agg(
        F.min("event_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return member.join(sizes, "component", "left").select(
        "event_id", "group_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))
