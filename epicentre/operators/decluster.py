"""Separate mainshocks from their foreshocks and aftershocks.

Events are ranked by magnitude, then time, then id.  Each has a window in
space and time that grows with its magnitude.  An event is a mainshock unless
the window of a higher-ranked mainshock covers it.

Going through the events one by one would be a single task's work.  Here they
are decided in rounds, everywhere at once: an event that no open event of
higher rank can reach is certainly a mainshock, and what its window covers is
certainly none.  Who can reach whom is looked up in grids, one per class of
magnitudes, whose cells are as wide as the largest window of the class is
across, so that a window touches at most two cells in every direction.  Cells
lie in space (points on the sphere in three dimensions) and time, which needs
no special case at the poles or the date line.  A cell keeps only its
highest-ranked event, so a crowded place costs no more than its rows.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicentre.operators import sizing
from epicentre.session import stored

EARTH_KM = 6371.0
DAY_SECONDS = 86400.0
# Whole magnitudes with a grid of their own; events below and above share the outer ones.
LOWEST, HIGHEST = -1, 9
MARGIN = 1.001
# The tables of a round grow with the events, and there are many rounds: only
# short ones are broadcast (half a million rows), the others are shuffled.
maybe_broadcast = partial(sizing.maybe_broadcast, limit_bytes=32 * 1024 * 1024)


def reach_km(magnitude: Column) -> Column:
    """How far from its epicentre an event's window reaches."""
    return F.pow(F.lit(10.0), 0.1238 * magnitude + 0.983)


def reach_days(magnitude: Column) -> Column:
    """How many days before and after it an event's window reaches."""
    return F.pow(F.lit(10.0), F.when(magnitude >= 6.5, 0.032 * magnitude + 2.7389)
                 .otherwise(0.5409 * magnitude - 0.547))


def grid_size(grade: int) -> tuple[float, float | None]:
    """Cell width in km and days for a class: twice the largest reach in it; no days, all of time."""
    if grade == HIGHEST:
        return 4 * EARTH_KM * MARGIN, None
    top = grade + 1
    days = 10 ** (0.5409 * min(top, 6.5) - 0.547)
    if top >= 6.5:
        days = max(days, 10 ** (0.032 * top + 2.7389))
    return 2 * MARGIN * 10 ** (0.1238 * top + 0.983), 2 * MARGIN * days


def cell(grade: int, place: list[Column], day: Column) -> Column:
    """The cell of a point as one number; equal numbers of different cells only cost a comparison."""
    width, days = grid_size(grade)
    time = F.lit(0) if days is None else F.floor(day / days)
    return F.xxhash64(F.lit(grade), *[F.floor(c / width) for c in place], time)


def with_cells(events: DataFrame) -> DataFrame:
    """Add ``own``, the event's cell in each grid that may matter to it, and ``touched`` by its window."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    day = F.unix_micros(F.col("event_time").cast("timestamp")) / 1e6 / DAY_SECONDS
    events = (events.withColumn("x", EARTH_KM * F.cos(lat) * F.cos(lon)).withColumn("y", EARTH_KM * F.cos(lat) * F.sin(lon))
                    .withColumn("z", EARTH_KM * F.sin(lat)).withColumn("day", day)
                    .withColumn("km", F.least(reach_km(F.col("magnitude")), F.lit(2 * EARTH_KM)))
                    .withColumn("days", reach_days(F.col("magnitude")))
                    .withColumn("grade", F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.floor("magnitude")))))
    place = [F.col(c) for c in "xyz"]
    own = F.array(*[F.when(F.col("grade") <= g, cell(g, place, F.col("day"))) for g in range(LOWEST, HIGHEST + 1)])
    touched = F.lit(None).cast("array<bigint>")
    for g in range(LOWEST, HIGHEST + 1):
        corners = [cell(g, [c + s * F.col("km") for c, s in zip(place, signs)], F.col("day") + signs[3] * F.col("days"))
                   for signs in product((-1, 1), repeat=4)]
        touched = F.when(F.col("grade") == g, F.array(*corners)).otherwise(touched)
    return (events.withColumn("own", F.filter(own, lambda c: c.isNotNull()))
                  .withColumn("touched", F.array_distinct(touched)))


def covers(main: str, event: str) -> Column:
    """Whether ``main`` outranks ``event`` and its window covers it, limits included."""
    def col(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}")

    lat1, lat2 = F.radians(col(main, "latitude")), F.radians(col(event, "latitude"))
    half = F.pow(F.sin((lat2 - lat1) / 2), F.lit(2.0)) + F.cos(lat1) * F.cos(lat2) * F.pow(
        F.sin(F.radians(col(event, "longitude") - col(main, "longitude")) / 2), F.lit(2.0))
    distance = 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return ((col(main, "rank") < col(event, "rank"))
            & (F.abs(col(event, "day") - col(main, "day")) <= col(main, "days"))
            & (distance <= reach_km(col(main, "magnitude"))))


def covered(mains: DataFrame, events: DataFrame) -> DataFrame:
    """(rank, main): every event that a window of ``mains`` covers, with each such mainshock's rank.

    Mainshocks keep a distance from each other, so an event meets few of them.
    """
    values = ["rank", "magnitude", "latitude", "longitude", "day", "days"]
    windows = mains.select(F.explode("touched").alias("cell"), F.struct(*values).alias("m"))
    points = events.select(F.explode("own").alias("cell"), F.struct(*values).alias("e"))
    windows, _ = maybe_broadcast(windows)
    return points.join(windows, "cell").where(covers("m", "e")).select(
        F.col("e.rank").alias("rank"), F.col("m.rank").alias("main"))


def declustered(events: DataFrame) -> DataFrame:
    """(event_id, mainshock_id, role) for every event of a catalogue.

    ``events`` has event_id (unique), magnitude, event_time, latitude and
    longitude, none of them null and the magnitude finite.  An event belongs
    to the highest-ranked mainshock whose window covers it; its role is
    'foreshock' if it is earlier than that, else 'aftershock'.  A mainshock
    belongs to itself.
    """
    order = [F.col("magnitude").desc(), "event_time", "event_id"]
    # Sorted rows are numbered in their order: a few bytes that stand for magnitude, time and id.
    ranked = stored(events.select("event_id", "magnitude", "event_time", "latitude", "longitude").orderBy(*order)
                          .withColumn("rank", F.monotonically_increasing_id()), "ranked-events")
    columns = ["rank", "magnitude", "latitude", "longitude", "day", "days", "own", "touched"]
    every = stored(with_cells(ranked).select(*columns), "events-in-cells")
    still_open, mains = every, []
    while not still_open.isEmpty():
        # The highest rank among the windows that touch a cell, reduced inside every task.
        reached = still_open.select(F.explode("touched").alias("cell"), "rank").groupBy("cell").agg(
            F.min("rank").alias("first"))
        reached, _ = maybe_broadcast(reached)
        above = (still_open.select(F.explode("own").alias("cell"), "rank").join(reached, "cell")
                           .groupBy("rank").agg(F.min("first").alias("first")))
        free = above.where(F.col("first") >= F.col("rank")).select("rank")
        found = stored(still_open.join(free, "rank", "left_semi"), "mainshocks")
        mains.append(found)
        decided = covered(found, still_open).select("rank").unionByName(found.select("rank"))
        still_open = stored(still_open.join(decided, "rank", "left_anti"), "open-events")
    if not mains:
        return events.select("event_id", F.col("event_id").alias("mainshock_id"), F.lit("mainshock").alias("role"))
    chosen = mains[0]
    for found in mains[1:]:
        chosen = chosen.unionByName(found)
    belongs = covered(chosen, every.join(chosen, "rank", "left_anti")).groupBy("rank").agg(F.min("main").alias("main"))
    own = chosen.select("rank", F.col("rank").alias("main"))
    event = ranked.select("rank", "event_id", "event_time")
    main = ranked.select(F.col("rank").alias("main"), F.col("event_id").alias("mainshock_id"),
                         F.col("event_time").alias("main_time"))
    role = (F.when(F.col("main") == F.col("rank"), "mainshock")
             .when(F.col("event_time") < F.col("main_time"), "foreshock").otherwise("aftershock"))
    return own.unionByName(belongs).join(event, "rank").join(main, "main").select(
        "event_id", "mainshock_id", role.alias("role"))
