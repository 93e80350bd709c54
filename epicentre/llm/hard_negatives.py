"""Hard negatives: rows of another label that score nearly as high as a positive.

For every anchor the best rows of its own label are its positives, and for
every positive the best rows of other labels within a window of scores below
it are its hard negatives.  Scores are inner products of whole numbers.

All rows are searched, but few are scored.  Rows are sorted by length and cut
into blocks, so that a block bounds how far a score can reach; an anchor that
cannot reach its threshold there skips the block.  Otherwise the threshold
bounds the angle between anchor and row, and with it the value of each
coordinate of the row.  Every block keeps the rows sorted by each coordinate:
the anchor's largest coordinates (its focus) select ranges of these lists, and
only rows in all of them are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicentre.session import ship_package, stored

# Rows to a block, and anchors that are searched for together.
BLOCK_ROWS = 4096
ANCHORS = 20_000
FOCUS = 4
SLACK = 1e-9
# Longer vectors could have scores beyond 64 bits.
LONGEST = float(2 ** 31)
BLOCK = "width int, longest double, ids binary, labels binary, values binary, orders binary"


@dataclass
class Block:
    """Rows of similar length: ids, labels, whole numbers, and their order by each coordinate."""

    longest: float
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    orders: np.ndarray

    @staticmethod
    def of(row: dict) -> Block:
        width = row["width"]
        return Block(row["longest"], np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64),
                     np.frombuffer(row["values"], np.float64).reshape(-1, width),
                     np.frombuffer(row["orders"], np.uint16).reshape(width, -1))

    def __post_init__(self) -> None:
        lengths = np.linalg.norm(self.values, axis=1, keepdims=True)
        self.units = self.values / np.where(lengths, lengths, 1)
        self.sorted = [self.units[order, c] for c, order in enumerate(self.orders)]

    def candidates(self, unit: np.ndarray, length: float, least: float) -> np.ndarray:
        """Rows that may score ``least`` or more with an anchor of this direction and length."""
        if least <= 0:
            return np.arange(len(self.ids))
        cosine = least / max(length * self.longest, 1e-300)
        if cosine > 1 + SLACK:
            return np.zeros(0, np.int64)
        angle = np.arccos(min(cosine, 1.0)) + SLACK
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        own = np.arccos(np.clip(unit[focus], -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)) - SLACK, np.cos(np.maximum(own - angle, 0)) + SLACK
        ranges = [(np.searchsorted(self.sorted[c], a), np.searchsorted(self.sorted[c], b, "right"))
                  for c, a, b in zip(focus, low, high)]
        best = min(range(len(focus)), key=lambda n: ranges[n][1] - ranges[n][0])
        rows = self.orders[focus[best]][slice(*ranges[best])]
        values = self.units[np.ix_(rows, focus)]
        return rows[((values >= low) & (values <= high)).all(axis=1)].astype(np.int64)


def scores(values: np.ndarray, anchor: np.ndarray, bound: float) -> np.ndarray:
    """Exact inner products; ``bound`` limits them and all their partial sums."""
    if bound < 2 ** 53:
        return (values @ anchor).astype(np.int64)
    return (values.astype(np.int64).astype(object) @ anchor.astype(np.int64).astype(object)).astype(np.int64)


def whole_numbers(rows: DataFrame, scale: int) -> DataFrame:
    """(id, label, width, length, vector) of usable rows, components times ``scale`` rounded down."""
    vector = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    return (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable)
                .withColumn("vector", vector).withColumn("length", length)
                .where((F.col("length") < LONGEST) & (F.size("vector") > 0))
                .select("id", "label", F.size("vector").alias("width"), "length", "vector"))


def blocks(rows: DataFrame) -> DataFrame:
    """Rows in blocks of similar length; neither equal lengths nor equal rows crowd a task."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while held.num_rows >= BLOCK_ROWS:
                yield from block(held.slice(0, BLOCK_ROWS))
                held = held.slice(BLOCK_ROWS)
        if held is not None and held.num_rows:
            yield from block(held)

    def block(table: pa.Table) -> Iterator[pa.RecordBatch]:
        widths = table.column("width").to_numpy()
        for width in np.unique(widths):
            own = table.filter(pa.array(widths == width)).combine_chunks()
            values = own.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width)
            lengths = own.column("length").to_numpy()
            units = values / np.where(lengths, lengths, 1)[:, None]
            yield pa.RecordBatch.from_pylist([{
                "width": int(width), "longest": float(lengths.max()),
                "ids": own.column("id").to_numpy().tobytes(), "labels": own.column("label").to_numpy().tobytes(),
                "values": values.tobytes(), "orders": np.argsort(units, axis=0).T.astype(np.uint16).tobytes(),
            }], pa.schema([("width", pa.int32()), ("longest", pa.float64()), ("ids", pa.binary()),
                           ("labels", pa.binary()), ("values", pa.binary()), ("orders", pa.binary())]))

    # The id and a hash split equal lengths between tasks.
    order = [F.col("width"), F.desc("length"), F.col("id"), F.xxhash64("label", "vector")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(packed, BLOCK)


@dataclass
class Search:
    """An anchor and windows of scores; from each window the best ``most`` rows are wanted."""

    anchor: int
    label: int
    vector: np.ndarray
    windows: list[tuple[int | None, int | None]]

    def __post_init__(self) -> None:
        self.length = float(np.linalg.norm(self.vector))
        self.unit = self.vector / (self.length or 1)


class Found:
    """The best rows so far of each window of a search."""

    def __init__(self, search: Search, same_label: bool, most: int):
        self.search, self.same_label, self.most = search, same_label, most
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(search.windows)

    def least(self) -> float:
        """The lowest score that can still enter any window."""
        lows = [float("-inf") if low is None else low for low, _ in self.search.windows]
        return min(max(low, own[-1]) if len(own) == self.most else low for low, (own, _) in zip(lows, self.best))

    def look(self, block: Block) -> None:
        search = self.search
        rows = block.candidates(search.unit, search.length, self.least())
        rows = rows[(block.ids[rows] != search.anchor) & ((block.labels[rows] == search.label) == self.same_label)]
        if not len(rows):
            return
        found, ids = scores(block.values[rows], search.vector, search.length * block.longest), block.ids[rows]
        for n, (low, high) in enumerate(search.windows):
            fits = np.ones(len(rows), bool) if low is None else (found >= low) & (found <= high)
            if fits.any():
                own, whose = (np.concatenate(pair) for pair in zip(self.best[n], (found[fits], ids[fits])))
                first = np.lexsort((whose, -own))[:self.most]
                self.best[n] = own[first], whose[first]


def searched(blocked: DataFrame, searches: list[Search], same_label: bool, most: int) -> DataFrame:
    """(anchor, window, score, id): the best ``most`` rows of every window over all blocks."""
    shared = blocked.sparkSession.sparkContext.broadcast(searches)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        founds = [Found(s, same_label, most) for s in shared.value]
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1).to_pylist()[0]
                block = Block.of(row)
                for found in founds:
                    if len(found.search.vector) == row["width"]:
                        found.look(block)
        rows = [(f.search.anchor, f.search.label, n, score, other) for f in founds
                for n, (own, ids) in enumerate(f.best) for score, other in zip(own.tolist(), ids.tolist())]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             ["anchor", "label", "window", "score", "id"])

    best = Window.partitionBy("anchor", "label", "window").orderBy(F.desc("score"), "id")
    found = blocked.mapInArrow(run, "anchor long, label long, window long, score long, id long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors_every: int = 100, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label",
                   anchors_at_once: int = ANCHORS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows whose id is divisible by ``anchors_every``.  An
    anchor's positives are the ``positives`` best other rows of its label; for
    each of them the ``negatives`` best rows of other labels are returned that
    score at most as high as it and at least ``least_percent`` of it.  Equal
    scores go to the smaller id.  Components are multiplied by ``scale`` and
    rounded down before scoring.

    Rows without an id, a label (a whole number) or a vector take no part, nor
    do vectors that are empty, hold null or non-finite components or are so
    long that scores might not fit 64 bits.  Vectors of different widths are
    never compared.  Repeated rows count as often as they occur, but an anchor
    is searched for once, and rows with the anchor's own id are not among its
    results.
    """
    ship_package(vectors.sparkSession)
    spark = vectors.sparkSession
    rows = stored(whole_numbers(vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector")), scale), "whole-vectors")
    blocked = stored(blocks(rows), "vector-blocks")
    anchors = rows.where(F.col("id") % anchors_every == 0).select("id", "label", "vector").distinct()
    rounds = max(1, -(-anchors.count() // anchors_at_once))
    results = []
    for n in range(rounds):
        # A bounded share of the anchors at a time, against all rows.
        own = anchors.where(F.pmod(F.xxhash64("id", "label"), F.lit(rounds)) == n).orderBy("id", "label").collect()
        searches = [Search(r["id"], r["label"], np.array(r["vector"]), [(None, None)]) for r in own]
        near = searched(blocked, searches, True, positives).orderBy("anchor", "label", "rank").collect()
        best: dict[tuple[int, int], list] = {}
        for r in near:
            best.setdefault((r["anchor"], r["label"]), []).append(r)
        for s in searches:
            # The lowest whole number that is at least the given percentage.
            s.windows = [(-(-least_percent * r["score"] // 100), r["score"])
                         for r in best.get((s.anchor, s.label), [])]
        found = searched(blocked, [s for s in searches if s.windows], False, negatives)
        of = spark.createDataFrame([(r["anchor"], r["label"], r["rank"] - 1, r["id"], r["score"]) for r in near],
                                   "anchor long, label long, window long, positive_id long, positive_score long")
        results.append(stored(found.join(of, ["anchor", "label", "window"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    return reduce(DataFrame.unionByName, results)
