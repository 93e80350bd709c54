"""How many independent earthquakes each part of the globe produces.

Events are counted in cells of 0.1 by 0.1 degree, and the counts are smoothed
with a bell curve over the distance between the cells' centres.  Whatever the
number of events, there are at most 6,480,000 cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicentre.operators.decluster import EARTH_KM

CELLS_PER_DEGREE = 10
EAST, NORTH = 180 * CELLS_PER_DEGREE, 90 * CELLS_PER_DEGREE
REACH_KM = 150.0
WIDTH_KM = 50.0


def cell_x(longitude: Column) -> Column:
    """Column of the grid, -1800 to 1799; the date line belongs to the first."""
    return wrapped(F.floor(CELLS_PER_DEGREE * longitude)).cast("int")


def cell_y(latitude: Column) -> Column:
    """Row of the grid, -900 to 899; the north pole belongs to the last."""
    return F.least(F.floor(CELLS_PER_DEGREE * latitude), F.lit(NORTH - 1)).cast("int")


def wrapped(x: Column) -> Column:
    """A column of the grid counted on across the date line."""
    return F.pmod(x + EAST, F.lit(2 * EAST)) - EAST


def spread(cells: DataFrame) -> DataFrame:
    """``cells`` (cell_x, cell_y, ...) with every cell (to_x, to_y) within reach and its ``weight``.

    Near the poles a cell reaches all the way round its row.
    """
    def centre(y: str) -> Column:
        return F.radians((F.col(y) + 0.5) / CELLS_PER_DEGREE)

    rows = math.ceil(math.degrees(REACH_KM / EARTH_KM) * CELLS_PER_DEGREE)
    limit = math.sin(REACH_KM / EARTH_KM / 2) ** 2
    pairs = cells.select("*", F.explode(F.sequence(
        F.greatest(F.col("cell_y") - rows, F.lit(-NORTH)),
        F.least(F.col("cell_y") + rows, F.lit(NORTH - 1)))).alias("to_y"))
    pairs = (pairs.withColumn("__north", F.pow(F.sin((centre("to_y") - centre("cell_y")) / 2), F.lit(2.0)))
                  .withColumn("__cosines", F.cos(centre("to_y")) * F.cos(centre("cell_y"))))
    # The widest step along the row that can be in reach, one cell to spare.
    widest = F.least(F.greatest((limit - F.col("__north")) / F.col("__cosines"), F.lit(0.0)), F.lit(1.0))
    steps = F.ceil(F.degrees(2 * F.asin(F.sqrt(widest))) * CELLS_PER_DEGREE).cast("int") + 1
    pairs = pairs.select("*", F.explode(F.sequence(
        F.greatest(-steps, F.lit(-EAST)), F.least(steps, F.lit(EAST - 1)))).alias("__step"))
    half = F.col("__north") + F.col("__cosines") * F.pow(
        F.sin(F.radians(F.col("__step") / CELLS_PER_DEGREE) / 2), F.lit(2.0))
    distance = 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return (pairs.withColumn("__km", distance).where(F.col("__km") <= REACH_KM)
                 .select(*cells.columns, wrapped(F.col("cell_x") + F.col("__step")).cast("int").alias("to_x"), "to_y",
                         F.exp(-F.pow(F.col("__km") / WIDTH_KM, F.lit(2.0))).alias("weight")))


def smoothed_map(spark: SparkSession, events: DataFrame) -> DataFrame:
    """(cell_x, cell_y, events, smoothed_events) for every cell within reach of an event.

    ``events`` has longitude and latitude, neither null.  ``smoothed_events``
    is the weighted mean of the counts of all cells in reach, empty ones too.
    """
    counts = events.groupBy(cell_x(F.col("longitude")).alias("cell_x"), cell_y(F.col("latitude")).alias("cell_y")).agg(
        F.count(F.lit(1)).alias("n"))
    # Each count becomes several hundred rows or more, so the few bytes of the
    # counts are no measure of the work: they are dealt to a set number of tasks.
    # Neighbours share a task, which adds up nearly all of their rows itself.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    counts = counts.repartitionByRange(tasks, "cell_y", "cell_x")
    here = (F.col("to_x") == F.col("cell_x")) & (F.col("to_y") == F.col("cell_y"))
    sums = spread(counts).groupBy("to_x", "to_y").agg(
        F.sum(F.when(here, F.col("n")).otherwise(F.lit(0))).alias("events"), F.sum(F.col("n") * F.col("weight")).alias("total"))
    # All cells of a row have the same weights around them: 1,800 sums in all.
    rows = spark.range(-NORTH, NORTH).select(F.lit(0).alias("cell_x"), F.col("id").cast("int").alias("cell_y"))
    weights = spread(rows).groupBy(F.col("cell_y").alias("to_y")).agg(F.sum("weight").alias("weights"))
    return sums.join(F.broadcast(weights), "to_y").select(
        F.col("to_x").alias("cell_x"), F.col("to_y").alias("cell_y"), "events",
        (F.col("total") / F.col("weights")).alias("smoothed_events"))
