"""Spatial joins between event points and polygon layers.

Both joins keep the event table where it is: the polygon side is turned into
a small index keyed by an integer cell, the index is broadcast after its size
has been measured (with a shuffle join as the way beyond that size), and the
geometric test runs over short edge arrays inside the point's own row: as
higher-order functions for containment, in Arrow batches for distances.  No cartesian product or nested-loop join with the event
table is planned.

Point in polygon
    Edges are filed under every horizontal band (height ``band``) they touch.
    A point needs only the edges of its own band: a horizontal ray to the
    east crosses an edge only if the edge spans the point's latitude.  The
    crossing count over all rings of a part decides (holes included); a point
    on an edge or vertex counts as inside.

Nearest polygon
    Exact, with no distance cap.  Edges are filed under the coarse square
    cells they touch.  A coarse cell holding points looks only into the edge
    cells that may hold a nearest edge: those not farther away than the
    farthest corner of some cell that surely holds one.  For a cell with
    centre c and half-diagonal h, let d be the distance from c to its nearest
    edge; any point p of the cell has its nearest edge within d + 2h of c
    (triangle inequality), so edges farther than that are pruned.  The pruning
    runs coarse to fine, each cell starting from its parent's list, and only
    for cells holding points.  At the finest level each point scans its cell's
    short list, all points of a batch at once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicentre.functions.distances import nearest_of
from epicentre.operators.sizing import maybe_broadcast
from epicentre.session import cut_lineage, keep, ship_package

def edges_of(shapes: DataFrame, keep: list[str], geometry: str = "geometry") -> DataFrame:
    """One row per polygon edge: ``keep`` columns, part, ring, x1, y1, x2, y2."""
    parts = shapes.select(*keep, F.posexplode(geometry).alias("part", "rings"))
    rings = parts.select(*keep, "part", F.posexplode("rings").alias("ring", "pts"))
    pts = F.col("pts")
    segs = F.when(F.size(pts) >= 2, F.transform(
        F.sequence(F.lit(0), F.size(pts) - 2),
        lambda i: F.struct(
            pts[i][0].alias("x1"), pts[i][1].alias("y1"),
            pts[i + 1][0].alias("x2"), pts[i + 1][1].alias("y2")),
    ))
    return (rings.select(*keep, "part", "ring", F.explode(segs).alias("e"))
                 .select(*keep, "part", "ring", "e.x1", "e.y1", "e.x2", "e.y2"))


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Orient every edge so (x1, y1) is the lexicographically smaller end.

    A border shared by two polygons then yields bit-identical distances on
    both sides, so equal distances really compare equal.
    """
    swap = (F.col("x1") > F.col("x2")) | ((F.col("x1") == F.col("x2")) & (F.col("y1") > F.col("y2")))
    return edges.select(
        *[c for c in edges.columns if c not in ("x1", "y1", "x2", "y2")],
        F.when(swap, F.col("x2")).otherwise(F.col("x1")).alias("x1"),
        F.when(swap, F.col("y2")).otherwise(F.col("y1")).alias("y1"),
        F.when(swap, F.col("x1")).otherwise(F.col("x2")).alias("x2"),
        F.when(swap, F.col("y1")).otherwise(F.col("y2")).alias("y2"),
    )


# ------------------------------------------------------------ expressions

def on_segment(e: Column, px: Column, py: Column) -> Column:
    """Point lies on the closed segment (inside its box, zero cross product).

    Few edges of a band reach the point's height, so that is asked first.
    """
    cross = (e.x2 - e.x1) * (py - e.y1) - (e.y2 - e.y1) * (px - e.x1)
    return ((py >= F.least(e.y1, e.y2)) & (py <= F.greatest(e.y1, e.y2))
            & (px >= F.least(e.x1, e.x2)) & (px <= F.greatest(e.x1, e.x2))
            & (cross == 0))


def ray_crosses(e: Column, px: Column, py: Column) -> Column:
    """The eastward horizontal ray from the point crosses the edge.

    Half-open in y, so a ray through a vertex counts the two edges meeting
    there once between them.
    """
    return ((e.y1 > py) != (e.y2 > py)) & (
        px < e.x1 + (py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1))


def part_contains(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd containment over all rings of a part, edges inclusive."""
    crossings = F.size(F.filter(edges, lambda e: ray_crosses(e, px, py)))
    return (crossings % 2 == 1) | F.exists(edges, lambda e: on_segment(e, px, py))


def segment_distance(e: Column, px: Column, py: Column) -> Column:
    """Euclidean distance from a point to a segment.

    When the closest point is an endpoint the endpoint itself is used, so two
    edges meeting at a vertex give the same distance there.
    """
    dx = e.x2 - e.x1
    dy = e.y2 - e.y1
    len2 = dx * dx + dy * dy
    t = ((px - e.x1) * dx + (py - e.y1) * dy) / len2
    to_start = F.sqrt((px - e.x1) * (px - e.x1) + (py - e.y1) * (py - e.y1))
    to_end = F.sqrt((px - e.x2) * (px - e.x2) + (py - e.y2) * (py - e.y2))
    qx = e.x1 + t * dx
    qy = e.y1 + t * dy
    inner = F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))
    return (F.when(len2 == 0, to_start)
             .when(t <= 0, to_start)
             .when(t >= 1, to_end)
             .otherwise(inner))


# ------------------------------------------------------------ containment

@dataclass(frozen=True)
class BandIndex:
    """Polygon parts filed by (group, band)."""

    table: DataFrame          # group cols, band, parts: array<struct<payload, bbox, edges>>
    group_cols: tuple[str, ...]
    band: float
    broadcast: bool | None = None   # measured decision; None = measure on use

    def materialized(self) -> "BandIndex":
        """Checkpoint the index and measure it once for all later lookups."""
        table = cut_lineage(self.table)
        table, fits = maybe_broadcast(table, _band_entries())
        return BandIndex(table, self.group_cols, self.band, fits)


def _band_entries():
    return F.aggregate(F.col("parts"), F.lit(0), lambda acc, p: acc + F.size(p.edges))


def band_index(edges: DataFrame, payload: list[str], band: float,
               group_cols: list[str] | None = None) -> BandIndex:
    """Index polygon parts by horizontal band for containment lookups.

    ``edges`` has ``payload`` and ``group_cols`` columns, ``shape_id``, part
    and x1, y1, x2, y2.  ``band`` should be a power of two so that band
    numbers of points and edges agree exactly.
    """
    group_cols = list(group_cols or [])
    part_key = group_cols + [c for c in payload if c not in group_cols] + ["shape_id", "part"]
    lo = F.floor(F.least("y1", "y2") / band)
    hi = F.floor(F.greatest("y1", "y2") / band)
    banded = edges.withColumn("band", F.explode(F.sequence(lo, hi)))
    per_band = banded.groupBy(*part_key, "band").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
    bbox = edges.groupBy("shape_id", "part").agg(
        F.min(F.least("x1", "x2")).alias("min_x"), F.max(F.greatest("x1", "x2")).alias("max_x"),
        F.min(F.least("y1", "y2")).alias("min_y"), F.max(F.greatest("y1", "y2")).alias("max_y"))
    parts = per_band.join(bbox, ["shape_id", "part"])
    payload_struct = [F.col(c) for c in payload]
    table = parts.groupBy(*group_cols, "band").agg(F.collect_list(F.struct(
        *payload_struct, "min_x", "max_x", "min_y", "max_y", "edges")).alias("parts"))
    return BandIndex(table, tuple(group_cols), band)


def containing_parts(points: DataFrame, index: BandIndex, x: str, y: str,
                     out: str = "hits") -> DataFrame:
    """Add ``out``: the index parts containing each point (payload fields).

    One output row per input row.  The index is broadcast when its measured
    size allows, otherwise both sides shuffle on (group, band).
    """
    band_col = "__band"
    pts = points.withColumn(band_col, F.floor(F.col(y) / index.band))
    table = index.table.withColumnRenamed("band", band_col)
    if index.broadcast is None:
        table, _ = maybe_broadcast(table, _band_entries())
    elif index.broadcast:
        table = F.broadcast(table)
    joined = pts.join(table, list(index.group_cols) + [band_col], "left")
    px, py = F.col(x), F.col(y)
    hits = F.filter(F.coalesce(F.col("parts"), F.array()), lambda p: (
        (px >= p.min_x) & (px <= p.max_x) & (py >= p.min_y) & (py <= p.max_y)
        & part_contains(p.edges, px, py)))
    return joined.withColumn(out, hits).drop("parts", band_col)


# ------------------------------------------------------------ nearest edge

# Cells in projected metres: level k cells are 2^k times smaller than 2 * 2^25 m,
# which covers the whole Mollweide plane.  Edges are filed at the first level of
# the schedule, and candidate lists are refined at all; the last one (cells of
# 131 km) is where points scan their lists.  Coarse levels are cheap
# (code-generated pair rows), and the level between leaves the many cells of the
# last one short lists to start from.
ROOT_HALF_SIZE = float(2 ** 25)
SCHEDULE = (5, 7, 9)
_SLACK = 1e-9
_GROUP = "__nn_group"


def cell_size(level: int) -> float:
    return 2 * ROOT_HALF_SIZE / 2 ** level


@dataclass(frozen=True)
class FiledEdges:
    """Polygon edges by coarse cell, within groups if there are any."""

    table: DataFrame            # group, ei, ej, cands: array<struct<name, x1, y1, x2, y2>>
    filled: DataFrame | Column  # which cells hold edges: per group, or of all edges as a constant

    @property
    def keys(self) -> list[str]:
        return [_GROUP] if _GROUP in self.table.columns else []


def file_edges(edges: DataFrame, name: str, group_col: str | None = None) -> FiledEdges:
    """File canonical ``edges`` (``name``, x1, y1, x2, y2) under every coarse cell that they may touch.

    The cells of edges without groups are read to the driver: at most one for
    each cell of the plane, 1,024, however many edges there are.
    """
    size = cell_size(SCHEDULE[0])
    keys = [_GROUP] if group_col else []
    if group_col:
        edges = edges.withColumn(_GROUP, F.col(group_col)).where(F.col(_GROUP).isNotNull())
    edge = F.struct(F.col(name).alias("name"), "x1", "y1", "x2", "y2").alias("e")

    def cells(a: str, b: str) -> Column:
        return F.explode(F.sequence(F.floor(F.least(a, b) / size), F.floor(F.greatest(a, b) / size)))

    filed = edges.select(*keys, edge, "y1", "y2", cells("x1", "x2").alias("ei")) \
                 .select(*keys, "e", "ei", cells("y1", "y2").alias("ej"))
    # The box of an edge can reach into cells that the edge misses; its first end is surely in one.
    starts = (F.floor(F.col("e.x1") / size) == F.col("ei")) & (F.floor(F.col("e.y1") / size) == F.col("ej"))
    table = cut_lineage(filed.groupBy(*keys, "ei", "ej").agg(
        F.collect_list("e").alias("cands"), F.max(starts).alias("sure")))
    cell = F.struct("ei", "ej", "sure")
    if group_col:
        return FiledEdges(table, cut_lineage(table.groupBy(*keys).agg(F.collect_list(cell).alias("filled"))))
    known = table.select("ei", "ej", "sure").collect()
    return FiledEdges(table, F.array(*[F.struct(*map(F.lit, r)) for r in known])
                      .cast("array<struct<ei:bigint,ej:bigint,sure:boolean>>"))


def coarse_candidates(cells: DataFrame, filed: FiledEdges) -> DataFrame:
    """Edges that may be the nearest of some point in each coarse cell (i, j): (group, i, j, cands)."""
    def apart(e: Column, more: int) -> Column:
        """Distance of both cells in cell widths: at least with ``more`` -1, at most with 1."""
        dx = F.greatest(F.abs(e.ei - F.col("i")) + more, F.lit(0))
        dy = F.greatest(F.abs(e.ej - F.col("j")) + more, F.lit(0))
        return F.sqrt((dx * dx + dy * dy).cast("double"))

    if filed.keys:
        cells = cells.join(filed.filled, filed.keys)
    else:
        cells = cells.withColumn("filled", filed.filled)
    reach = F.array_min(F.transform(F.filter("filled", lambda e: e.sure), lambda e: apart(e, 1)))
    near = cells.withColumn("reach", reach * (1 + _SLACK)).select(*filed.keys, "i", "j", F.explode(
        F.filter("filled", lambda e: apart(e, -1) <= F.col("reach"))).alias("e"))
    return near.select(*filed.keys, "i", "j", "e.ei", "e.ej").join(
        filed.table.drop("sure"), [*filed.keys, "ei", "ej"]).drop("ei", "ej")


def nearest_edges(points: DataFrame, filed: FiledEdges, x: str, y: str, need: Column,
                  group_col: str | None = None, out: str = "best", held: list | None = None,
                  places: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the nearest edge of each point that ``need``s one.

    Exact, with no distance cap.  When the edges were filed in groups, a point
    is matched only to edges of its own, named by ``group_col``.  ``out`` is
    struct<d, null_name, name> of the closest edge, ties broken by name with
    nulls last; it is null for rows not needing a search, with a null
    coordinate, or whose group has no edges.  One output row per input row.

    ``places`` may hold ``x`` and ``y`` of all points, when they can be had
    without what ``points`` went through before; then that runs only once.
    """
    ship_package(points.sparkSession)
    keys = filed.keys
    wanted = need & F.col(x).isNotNull() & F.col(y).isNotNull()
    if keys:
        points = points.withColumn(_GROUP, F.col(group_col))
        wanted = wanted & F.col(_GROUP).isNotNull()
    finest = SCHEDULE[-1]

    def with_cell(df: DataFrame, where: Column) -> DataFrame:
        return df.withColumns({c: F.when(where, F.floor(F.col(v) / cell_size(finest))).cast("long")
                               for c, v in (("__ci", x), ("__cj", y))})

    pts = with_cell(points, wanted)
    located = pts if places is None else with_cell(places, F.col(x).isNotNull() & F.col(y).isNotNull())
    # Filtered once it is kept: a filter before that would repeat what computes the coordinates.
    occupied = keep(located.select(*keys, F.col("__ci").alias("ci"), F.col("__cj").alias("cj")).distinct(), held)
    occupied = occupied.where(F.col("ci").isNotNull())

    # A cell is few bytes but much work, so cells are dealt to a set number of
    # tasks, which join and group them where they are.
    tasks = points.sparkSession.sparkContext.defaultParallelism
    current = None
    for previous, level in zip((None, *SCHEDULE), SCHEDULE):
        shift = finest - level
        size = cell_size(level)
        half_diag = size * math.sqrt(2) / 2
        cells = occupied.select(
            *keys, F.shiftright("ci", shift).alias("i"), F.shiftright("cj", shift).alias("j")
        ).repartition(tasks, *keys, "i", "j").distinct()
        if previous is None:
            joined = coarse_candidates(cells, filed)
        else:
            step = level - previous
            cells = (cells.withColumn("pi", F.shiftright("i", step))
                          .withColumn("pj", F.shiftright("j", step)))
            parent, _ = maybe_broadcast(current.withColumnRenamed("i", "pi").withColumnRenamed("j", "pj"), F.size("cands"))
            joined = cells.join(parent, [*keys, "pi", "pj"])
        cx = (F.col("i") + 0.5) * size
        cy = (F.col("j") + 0.5) * size
        # One row per (cell, candidate edge): the distance is a plain,
        # code-generated expression; one grouped aggregate per level then
        # keeps the edges within d + 2h of the cell centre.
        pairs = joined.select(*keys, "i", "j", F.explode("cands").alias("e"))
        pairs = pairs.withColumn("d", segment_distance(F.col("e"), cx, cy))
        grouped = pairs.groupBy(*keys, "i", "j").agg(
            F.min("d").alias("dmin"), F.collect_list(F.struct("e", "d")).alias("ds"))
        limit = (F.col("dmin") + 2 * half_diag) * (1 + _SLACK) + 1e-6
        kept = F.transform(F.filter("ds", lambda x: x.d <= limit), lambda x: x.e)
        current = keep(grouped.select(*keys, "i", "j", kept.alias("cands")), held)

    cell_table = (current.withColumnRenamed("i", "__ci").withColumnRenamed("j", "__cj"))
    cell_table, _ = maybe_broadcast(cell_table, F.size("cands"))
    joined = pts.join(cell_table, [*keys, "__ci", "__cj"], "left")
    px, py = F.col(x), F.col(y)
    nearest = F.arrow_udf(nearest_of, "struct<d: double, null_name: boolean, name: string>")
    # Lists without nulls reach an Arrow batch faster.
    return joined.withColumn("cands", F.coalesce("cands", F.array())).withColumn(out, nearest("cands", px, py)).drop("cands", "__ci", "__cj", *keys)
