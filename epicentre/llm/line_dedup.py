"""Remove lines that many documents share.

Two Bloom filters find the candidates: one for line hashes seen once, one for
those seen again.  Only lines whose hash the second filter holds are
suspected repeats; they alone are shuffled, grouped by their exact text and
counted.  A filter never misses a repeat, and the count removes its false
alarms, so the result is exact at any filter size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from epicentre.session import ship_package, stored

# A filter is cut into segments of this many bits, by hash.  All segments
# together take at most 256 MB; with more lines than that serves well, more
# lines are counted exactly, and the result stays the same.
SEGMENT_BITS = 1 << 20
MOST_SEGMENTS = 2048
BITS_PER_LINE = 16


def line_keys(text: bytes | None) -> list[bytes]:
    """Each line without white space at its ends, A-Z lower-cased."""
    return [line.strip() for line in (text or b"").lower().split(b"\n")]


def probes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of its segment that every hash sets."""
    mask = np.uint64(SEGMENT_BITS - 1)
    return hashes & mask, (hashes >> np.uint64(20)) & mask


def segment_of(hashes: np.ndarray, segments: int) -> np.ndarray:
    return (hashes >> np.uint64(40)) % np.uint64(segments)


def repeated_hashes(docs: DataFrame, text: str, min_chars: int) -> list[bytes | None]:
    """The filter of hashes seen again, by segment."""
    lines = docs.agg(F.sum(F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"))) + 1)).first()[0]
    segments = min(MOST_SEGMENTS, 1 + (lines or 0) * BITS_PER_LINE // SEGMENT_BITS)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [xxh3_64_intdigest(key) for doc in batch.column(0)
                     for key in set(line_keys(doc.as_py())) if long_enough(key, min_chars)]
            # More than two copies tell the filters nothing new.
            hashes, counts = np.unique(np.array(found, np.uint64), return_counts=True)
            hashes = np.concatenate([hashes, hashes[counts > 1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(segment_of(hashes, segments).astype(np.int32)),
                 pa.array(hashes.view(np.int64))], ["segment", "hash"])

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        again: dict[int, np.ndarray] = {}
        for batch in batches:
            where = batch.column(0).to_numpy()
            hashes = batch.column(1).to_numpy().view(np.uint64)
            for segment in np.unique(where).tolist():
                if segment not in once:
                    once[segment], again[segment] = np.zeros((2, SEGMENT_BITS), bool)
                own, counts = np.unique(hashes[where == segment], return_counts=True)
                one, two = probes(own)
                seen = (once[segment][one] & once[segment][two]) | (counts > 1)
                again[segment][one[seen]] = again[segment][two[seen]] = True
                once[segment][one] = once[segment][two] = True
        for segment, bits in again.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([np.packbits(bits).tobytes()])], ["segment", "bits"])

    parts = (docs.select(F.col(text).cast("binary").alias("text"))
                 .mapInArrow(hashed, "segment int, hash long")
                 .repartition("segment").mapInArrow(filtered, "segment int, bits binary"))
    result: list[bytes | None] = [None] * segments
    for row in parts.collect():
        result[row["segment"]] = bytes(row["bits"])
    return result


def long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars <= 1 or len(key.decode()) >= min_chars)


def without_repeated_lines(docs: DataFrame, min_docs: int, min_chars: int = 1, min_words: int = 0,
                           keep_first: bool = False, only_changed_text: bool = False,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents.

    Lines are compared without white space at their ends and with A-Z in
    lower case; shorter ones than ``min_chars`` code points always stay, and so
    do those of fewer than ``min_words`` words between ASCII white space.
    ``keep_first`` leaves each repeated line where it comes first: in the
    document with the smallest id, at its first place there.  All columns
    stay, with the new text in place of the old, and these are added (in place
    of columns of that name): ``n_lines`` (before) and ``n_dropped``.  With
    ``only_changed_text`` they are not, and documents of which nothing but
    white space is left are left out.  A null text is one empty line and
    stays null.  Equal rows count as documents of their own; so do rows
    without an id, and none of them comes first unless all lack one.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    min_chars = max(min_chars, 2 * min_words - 1)  # a letter for each word and the blanks between
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    again = spark.sparkContext.broadcast(repeated_hashes(own, "text", min_chars))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [None if bits is None else np.frombuffer(bits, np.uint8) for bits in again.value]

        def held(hashes: np.ndarray) -> np.ndarray:
            found = np.zeros(len(hashes), bool)
            where = segment_of(hashes, len(filters)).astype(np.int64)
            for segment in np.unique(where).tolist():
                if filters[segment] is not None:
                    mine = np.flatnonzero(where == segment)
                    one, two = probes(hashes[mine])
                    found[mine] = bit(filters[segment], one) & bit(filters[segment], two)
            return found

        for batch in batches:
            owner, keys, places = [], [], []
            for row, doc in enumerate(batch.column(2)):
                at: dict[bytes, list[int]] = {}
                for place, key in enumerate(line_keys(doc.as_py())):
                    if long_enough(key, min_chars):
                        at.setdefault(key, []).append(place)
                owner += [row] * len(at)
                keys += at.keys()
                places += at.values()
            hit = np.flatnonzero(held(np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))))
            rows = pa.array(np.array(owner, np.int64)[hit])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows),
                 pa.array([keys[n] for n in hit], pa.binary()),
                 pa.array([places[n] for n in hit], pa.list_(pa.int32()))], ["id", "hash", "key", "places"])

    kind = docs.schema[id_col].dataType.simpleString()
    suspects = stored(
        own.select("id", F.xxhash64("text").alias("hash"), F.col("text").cast("binary").alias("text"))
           .mapInArrow(suspected, f"id {kind}, hash long, key binary, places array<int>"), "repeated-lines")
    common = (suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
                      .where(F.col("n") >= min_docs))
    if min_words:
        common = common.where(F.size(F.split(F.col("key").cast("string"), r"[\x20\x09-\x0D]+")) >= min_words)
    dropped = suspects.join(common.select("key", "first"), "key")
    if keep_first:
        dropped = dropped.withColumn("places", F.when(
            F.col("id").eqNullSafe(F.col("first")), F.expr("slice(places, 2, size(places))"))
            .otherwise(F.col("places")))
    # Equal rows lose the same lines, so their places are gathered once.
    dropped = dropped.groupBy("id", "hash").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("__places")) \
        .select(F.col("id").alias("__id"), F.col("hash").alias("__hash"), "__places")
    joined = docs.join(dropped, F.col(id_col).eqNullSafe(F.col("__id"))
                       & (F.xxhash64(text_col) == F.col("__hash")), "left")
    lines = F.split(F.col(text_col), "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__places"))
    kept = F.when(F.size("__places") > 0, F.array_join(
        F.transform(left, lambda n: F.get(lines, n)), "\n")).otherwise(F.col(text_col))
    if only_changed_text:
        empty = (F.size("__places") > 0) & ~kept.rlike(r"[^\x20\x09-\x0D]")
        return joined.where(~F.coalesce(empty, F.lit(False))).select(
            *[(kept if c == text_col else F.col(f"`{c}`")).alias(c) for c in docs.columns])
    return joined.select(
        *[(kept if c == text_col else F.col(f"`{c}`")).alias(c) for c in docs.columns
          if c not in ("n_lines", "n_dropped")],
        F.coalesce(F.size(lines), F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce(F.size("__places"), F.lit(0)).cast("long").alias("n_dropped"))


def bit(packed: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Bits of an array that ``np.packbits`` made."""
    places = places.astype(np.int64)
    return (packed[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1
