"""Find embeddings that point in nearly the same direction.

Vectors are filed in inverted lists by their nearest centre.  A search looks
into every list that can hold a neighbour and compares all cosines there in
blocks, as matrix products.  A list is left out only if the plane between its
centre and the nearest one, or the ball around its centre that holds all its
vectors, is out of reach.  Neither loses a neighbour, however the vectors are
spread.  Two blocks are compared once, and what is found counts for both.  The
blocks lie on shared storage, where tasks read them, so vectors are written
once however many lists they are compared with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicentre.llm.storage import read_block, write_blocks
from epicentre.operators.components import connected_components
from epicentre.session import ship_package, stored

# Distinct vectors that the centres are fitted on, at most about so many.
SAMPLE = 20_000
# Vectors meant for one list, lists at most, and vectors compared at a time.
PER_LIST, MOST_LISTS, BLOCK = 1000, 1024, 1024
# Blocks on each side of what a task compares at a time, and tasks, at most.
MOST_SIDE, MOST_TASKS = 8, 4096
SLACK = 1e-6


def centres(x: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Means of ``count`` clusters of the rows (k-means)."""
    means = x[rng.choice(len(x), min(count, len(x)), replace=False)].copy()
    for _ in range(rounds):
        nearest = squares(x, means).argmin(axis=1)
        for n in np.unique(nearest):
            means[n] = x[nearest == n].mean(axis=0)
    return means


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of both."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * a @ b.T, 0)


@dataclass
class Index:
    """Centres of the inverted lists."""

    coarse: np.ndarray

    @classmethod
    def fitted(cls, x: np.ndarray, lists: int) -> Index:
        return cls(centres(x, lists, np.random.default_rng(3)))

    def filed(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List of every vector and distance to its centre."""
        away = squares(x, self.coarse)
        return away.argmin(axis=1), np.sqrt(away.min(axis=1))

    def within_reach(self, x: np.ndarray, own: int, radii: np.ndarray, reach: float) -> np.ndarray:
        """For each row, filed in list ``own``, which lists may hold vectors within ``reach``.

        ``radii`` has the largest distance to its centre in each list.
        """
        away = squares(x, self.coarse)
        between = 2 * np.sqrt(squares(self.coarse[own:own + 1], self.coarse))
        ahead = away - away[:, own][:, None]
        return (ahead <= between * reach + SLACK) & (np.sqrt(away) <= radii + reach + SLACK)


def unit_rows(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Places and unit vectors (double precision) of the rows that have a direction."""
    places, found = [], []
    for n, row in enumerate(column):
        if row.is_valid and len(row) and not row.values.null_count:
            x = row.values.to_numpy(zero_copy_only=False).astype(float)
            top = np.abs(x).max()
            if np.isfinite(top) and top > 0:
                x = x / top
                places.append(n)
                found.append(x / np.sqrt(x @ x))
    return np.array(places, np.int64), found


def joined_labels(hit: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links within one block reach, for the rows and columns of ``hit``."""
    top = np.iinfo(np.int64).max
    la, lb = a.copy(), b.copy()
    while True:
        na = np.minimum(la, np.where(hit, lb[None, :], top).min(axis=1, initial=top))
        nb = np.minimum(lb, np.where(hit, na[:, None], top).min(axis=0, initial=top))
        if (na == la).all() and (nb == lb).all():
            return la, lb
        la, lb = na, nb


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Per row: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with a cosine of at least ``cosine`` are linked; ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest id that
    links reach, and ``kept`` marks the row with that id.  Null, empty and zero
    vectors, those with null or non-finite components and rows without an id
    are linked with nothing; vectors of different lengths are not either.
    Equal vectors are compared once and counted with the rows that hold them.
    """
    ship_package(vectors.sparkSession)
    spark = vectors.sparkSession
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK

    def directed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = unit_rows(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), pa.array([len(x) for x in found], pa.int32()),
                 pa.array([x.tobytes() for x in found], pa.binary())], ["id", "width", "unit"])

    own = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).where(
        F.col("id").isNotNull())
    rows = stored(own.mapInArrow(directed, "id long, width int, unit binary"), "unit-vectors")
    equal = stored(rows.groupBy("width", "unit").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")),
                   "equal-vectors")
    found = [linked_blocks(equal.where(F.col("width") == r["width"]), r["count"], cosine, reach)
             for r in equal.groupBy("width").count().collect()]
    empty = spark.createDataFrame([], "id long, links long, low long")
    links = stored(found[0] if found else empty, "vector-links") if len(found) < 2 else stored(
        union_all(found), "vector-links")
    groups = connected_components(links.select("id", "low"), "id", "low")
    # Directly linked rows: those of linked vectors, and the copies besides the row itself.
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    of_vector = (equal.join(counted.withColumnRenamed("id", "first"), "first", "left")
                      .join(groups.withColumnRenamed("node", "first"), "first", "left")
                      .select("width", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                              F.coalesce("component", "first").alias("component")))
    linked = rows.join(of_vector, ["width", "unit"]).groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    result = vectors.select(F.col(id_col)).join(linked.withColumnRenamed("id", "__id"),
                                                F.col(id_col) == F.col("__id"), "left")
    component = F.coalesce("component", id_col)
    return result.select(id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"),
                         F.coalesce(F.col(id_col) == component, F.lit(True)).alias("kept"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    first, *rest = frames
    for frame in rest:
        first = first.unionByName(frame)
    return first


def linked_blocks(equal: DataFrame, count: int, cosine: float, reach: float) -> DataFrame:
    """(id, links, low): for parts of the lists, rows linked to a vector and the smallest id reached."""
    spark = equal.sparkSession
    chosen = equal.where(F.pmod(F.xxhash64("unit"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / count) * (1 << 30)))
    sample = [np.frombuffer(r["unit"]) for r in chosen.select("unit").orderBy("unit").collect()]
    if not sample:
        sample = [np.frombuffer(equal.first()["unit"])]
    index = spark.sparkContext.broadcast(Index.fitted(np.stack(sample), min(MOST_LISTS, 1 + count // PER_LIST)))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.stack([np.frombuffer(v.as_py()) for v in batch.column(2)])
            nearest, away = index.value.filed(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(nearest.astype(np.int32)),
                 pa.array(away)], ["id", "copies", "unit", "list", "away"])

    placed = stored(equal.select(F.col("first").alias("id"), "copies", "unit").mapInArrow(
        filed, "id long, copies long, unit binary, list int, away double"), "filed-vectors")
    radii = np.full(len(index.value.coarse), -np.inf)
    # Lists are divided into blocks, which are numbered through; a row per list, MOST_LISTS at most.
    sizes, count = [], 0
    for r in placed.groupBy("list").agg(F.max("away").alias("radius"), F.count(F.lit(1)).alias("n")).collect():
        radii[r["list"]] = r["radius"]
        sizes.append((r["list"], count, -(-r["n"] // BLOCK)))
        count += sizes[-1][2]
    numbers = F.broadcast(spark.createDataFrame(sizes, "list int, first long, n long"))
    folder = write_blocks(placed.join(numbers, "list").select(
        "id", "copies", "unit", "list", (F.col("first") + F.pmod(F.xxhash64("id"), "n")).alias("block")), "vector-blocks")
    # A task compares some blocks with some others, each pair of blocks once.
    side = min(MOST_SIDE, 1 + count // 16)
    sides = -(-count // side)
    turn, other = F.floor(F.col("id") / sides), F.col("id") % sides
    squares_of_blocks = spark.range(0, sides * sides, 1, min(sides * sides, MOST_TASKS)).where(turn <= other).select(
        turn.alias("a"), other.alias("b"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(n: int) -> Block | None:
            rows = read_block(folder, n, ["id", "copies", "unit", "list"])
            return None if rows is None else Block.of(n, rows, index.value, radii, reach)

        for batch in batches:
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                mine = [block(n) for n in range(a * side, min((a + 1) * side, count))]
                for n in range(b * side, min((b + 1) * side, count)):
                    other = mine[n - a * side] if a == b else block(n)
                    for one in mine:
                        if one is not None and other is not None and one.number <= n:
                            found = block_links(one, other, cosine)
                            if found is not None:
                                yield found

    return squares_of_blocks.mapInArrow(compared, "id long, links long, low long")


@dataclass
class Block:
    """Vectors of one list, and the lists that may hold neighbours of each."""

    number: int
    ids: np.ndarray
    copies: np.ndarray
    unit: np.ndarray
    home: int
    near: np.ndarray

    @classmethod
    def of(cls, number: int, rows: pa.Table, index: Index, radii: np.ndarray, reach: float) -> Block:
        unit = np.stack([np.frombuffer(v) for v in rows["unit"].to_pylist()])
        home = rows["list"][0].as_py()
        return cls(number, rows["id"].to_numpy(), rows["copies"].to_numpy(), unit, home,
                   index.within_reach(unit, home, radii, reach))


def block_links(one: Block, other: Block, cosine: float) -> pa.RecordBatch | None:
    """(id, links, low) of the rows that two blocks, or the rows of one, link."""
    p, q = np.flatnonzero(one.near[:, other.home]), np.flatnonzero(other.near[:, one.home])
    if not len(p) or not len(q):
        return None
    x, y = one.unit[p], other.unit[q]
    # Single precision decides all but the closest cases; more than its error is left to double precision.
    error = (x.shape[1] + 4) * 2.0 ** -23
    rough = x.astype(np.float32) @ y.astype(np.float32).T
    hit = rough >= cosine - error
    if not hit.any():
        return None
    i, j = np.nonzero(hit & (rough < cosine + error))
    for s in range(0, len(i), 10_000):
        m, n = i[s:s + 10_000], j[s:s + 10_000]
        hit[m, n] = np.einsum("ij,ij->i", x[m], y[n]) >= cosine
    if one.number == other.number:
        np.fill_diagonal(hit, False)
    rows, columns = np.flatnonzero(hit.any(axis=1)), np.flatnonzero(hit.any(axis=0))
    if not len(rows):
        return None
    hit, p, q = hit[np.ix_(rows, columns)], p[rows], q[columns]
    low_p, low_q = joined_labels(hit, one.ids[p], other.ids[q])
    found = [(one.ids[p], hit @ other.copies[q], low_p)]
    # The rows of one block meet in both orders, those of two only here.
    if one.number != other.number:
        found.append((other.ids[q], one.copies[p] @ hit, low_q))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "links", "low"])
