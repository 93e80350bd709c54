"""Align the tokens of two tokenizers over a corpus and count which ids meet.

Tokenizer A is a byte-level BPE file, tokenizer B a SentencePiece model.  Both
cut a text into tokens that cover its bytes; tokens whose bytes overlap are
linked, and where both end at the same byte a group ends.  How often each pair
of ids is linked in the whole corpus is counted in dense vectors: the distinct
pairs get a minimal perfect hash, every task adds its counts to a vector
indexed by it, and the vectors are summed as a tree.  Each place keeps its
pair, so that a foreign pair is never taken for its own.  A second pass aligns
the documents again and looks the counts up.

Texts are encoded once and their ids stored; alignments are computed from the
ids, many documents at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicentre.session import ship_package, stored

# Pairs whose counts are looked up at a time; more take further passes.
SLICE_PAIRS = 1 << 21
# Entries of a count vector that travel together, and branches of the first sum.
PART = 1 << 16
BRANCHES = 16
# Bytes of token ids that are aligned together; a longer document is aligned alone.
BLOCK_BYTES = 1 << 20
BLANK = "▁"
# How byte-level vocabularies of this kind split texts before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_vocabulary(spec: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE file as bytes, with their ids.

    Printable bytes are written as themselves, the others as characters from
    256 on.  Ids are in the order of merging, so they serve as ranks.
    """
    parts = json.loads(spec)
    level = parts["pre_tokenizer"]
    if parts["normalizer"] is not None or level["type"] != "ByteLevel" or level["add_prefix_space"]:
        raise ValueError("a plain byte-level BPE file is needed")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}
    special = {t["content"] for t in parts["added_tokens"]}
    return {bytes(map(byte.__getitem__, t)): i for t, i in parts["model"]["vocab"].items() if t not in special}


class Encoders:
    """Both tokenizers, with the bytes that each of their ids stands for."""

    def __init__(self, spec_a: str, model_b: bytes):
        ranks = byte_vocabulary(spec_a)
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode()
                        for i, p in enumerate(pieces)]
        self.packed = np.dtype("<u2" if max(len(self.bytes_a), len(self.bytes_b)) <= 1 << 16 else "<i4")
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # Ids as text, each with the mark that may follow it: A's before "," and "|", B's before "," and ";".
        self.written = [f"{i}{mark}" for size, marks in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;"))
                        for mark in marks for i in range(size)]

    def encoded(self, text: str | None) -> tuple[bytes, bytes]:
        """Packed ids of a blank and ``text`` in both tokenizers; none if its bytes do not come back."""
        if not text:
            return b"", b""
        a, b, own = self.a.encode_ordinary(" " + text), self.b.encode(text), (" " + text).encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) != own or b"".join(map(self.bytes_b.__getitem__, b)) != own:
            return b"", b""
        return np.array(a, self.packed).tobytes(), np.array(b, self.packed).tobytes()


_ENCODERS: dict[int, Encoders] = {}


def worker_encoders(files: Broadcast) -> Encoders:
    """This worker's encoders for the two broadcast tokenizer files."""
    key = hash(files.value)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoders(*files.value)
    return _ENCODERS[key]


class Alignment:
    """The links and groups of several documents that have tokens, from their ids."""

    def __init__(self, encoders: Encoders, a: list[np.ndarray], b: list[np.ndarray]):
        self.encoders, self.a, self.b = encoders, np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        self.n_a, self.n_b = (np.array([len(ids) for ids in x]) for x in (a, b))
        # Both tokenizers cover the same bytes, so documents end together.
        ends_a, ends_b = np.cumsum(encoders.lengths_a[self.a]), np.cumsum(encoders.lengths_b[self.b])
        of_a, of_b = np.zeros(ends_a[-1] + 1, bool), np.zeros(ends_a[-1] + 1, bool)
        of_a[ends_a], of_b[ends_b] = True, True
        # Two tokens overlap in exactly one stretch between neighbouring ends of any token.
        ends = np.flatnonzero(of_a | of_b)
        self.ends_a, self.ends_b = of_a[ends], of_b[ends]
        self.link_a, self.link_b = np.cumsum(self.ends_a) - self.ends_a, np.cumsum(self.ends_b) - self.ends_b
        self.starts = np.searchsorted(self.link_a, np.cumsum(self.n_a) - self.n_a)

    def pairs(self) -> np.ndarray:
        """A's and B's id of every link, as one number."""
        return (self.a[self.link_a].astype(np.uint64) << np.uint64(32)) | self.b[self.link_b].astype(np.uint64)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """``values`` of links summed for each document."""
        return np.add.reduceat(values.astype(np.int64), self.starts)

    def groups(self) -> list[str]:
        """The ids of every document's groups as text."""
        last = self.ends_a & self.ends_b
        after_a, after_b = self.link_a[last] + 1, self.link_b[last] + 1
        group_a = np.repeat(np.arange(len(after_a)), np.diff(after_a, prepend=0))
        group_b = np.repeat(np.arange(len(after_b)), np.diff(after_b, prepend=0))
        ends_a, ends_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        ends_a[after_a - 1], ends_b[after_b - 1] = True, True
        size_a, size_b = len(self.encoders.bytes_a), len(self.encoders.bytes_b)
        # In every group A's ids come first, then B's.
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        codes[np.arange(len(self.a)) + np.concatenate([[0], after_b])[group_a]] = self.a + size_a * ends_a
        codes[np.arange(len(self.b)) + after_a[group_b]] = 2 * size_a + self.b + size_b * ends_b
        written, ends = self.encoders.written, np.cumsum(self.n_a + self.n_b)
        return ["".join(map(written.__getitem__, codes[end - n:end].tolist()))[:-1]
                for end, n in zip(ends.tolist(), (self.n_a + self.n_b).tolist())]


def aligned_blocks(encoders: Encoders, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Alignment]]:
    """Row numbers and the alignment of documents with tokens, some at a time; columns ``a`` and ``b``."""
    rows, a, b, held = [], [], [], 0
    for n, (own_a, own_b) in enumerate(zip(batch.column("a"), batch.column("b"))):
        own_a = own_a.as_py()
        if own_a:
            rows.append(n)
            a.append(np.frombuffer(own_a, encoders.packed))
            b.append(np.frombuffer(own_b.as_py(), encoders.packed))
            held += len(own_a)
        if held >= BLOCK_BYTES:
            yield np.array(rows), Alignment(encoders, a, b)
            rows, a, b, held = [], [], [], 0
    if rows:
        yield np.array(rows), Alignment(encoders, a, b)


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-spread 64-bit values of ``keys``, different ones for each level."""
    x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PairHash:
    """A minimal perfect hash: each of n known pairs has its own place from 0 to n - 1.

    Every level hashes the pairs left over into twice as many slots; those
    alone in a slot stay there, the others go on to the next level.
    """

    def __init__(self, pairs: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, placed = pairs, 0
        while len(left):
            size = 2 * len(left) + 1
            slot = (mixed(left, len(self.levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(slot, minlength=size) == 1
            self.levels.append(np.where(alone, placed - 1 + np.cumsum(alone), -1).astype(np.int32))
            placed += int(alone.sum())
            left = left[~alone[slot]]
        self.pairs = np.zeros(placed, np.uint64)
        self.pairs[self.places(pairs, checked=False)] = pairs

    def places(self, pairs: np.ndarray, checked: bool = True) -> np.ndarray:
        """The place of every pair, -1 for unknown ones if they are ``checked``."""
        found = np.full(len(pairs), -1, np.int64)
        open_ = np.arange(len(pairs))
        for n, level in enumerate(self.levels):
            place = level[(mixed(pairs[open_], n) % np.uint64(len(level))).astype(np.int64)]
            found[open_] = place
            open_ = open_[place < 0]
        if checked and len(self.pairs):
            found[self.pairs[found] != pairs] = -1
        return found


def encoded(docs: DataFrame, files: Broadcast) -> DataFrame:
    """(id, a, b) with the packed token ids of every text of ``docs`` (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = worker_encoders(files)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [encoders.encoded(text.as_py()) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, pa.binary()) for c in zip(*ids))], ["id", "a", "b"])

    kind = docs.schema["id"].dataType.simpleString()
    return stored(docs.mapInArrow(run, f"id {kind}, a binary, b binary"), "token-ids")


def distinct_pairs(tokens: DataFrame, files: Broadcast) -> DataFrame:
    """Every pair of ids that is linked anywhere, once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for _, alignment in aligned_blocks(worker_encoders(files), batch):
                seen = np.union1d(seen, alignment.pairs())
                if len(seen) >= SLICE_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int64))], ["pair"])
                    seen = seen[:0]
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int64))], ["pair"])

    return stored(tokens.select("a", "b").mapInArrow(run, "pair long").distinct(), "token-pairs")


def link_counts(tokens: DataFrame, files: Broadcast, places: Broadcast) -> np.ndarray:
    """How often every hashed pair is linked, in the order of places."""
    size = len(places.value.pairs)
    kind = "part int, branch int, counts binary"

    def packed(part: int, branch: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([branch], pa.int32()),
                                           pa.array([counts.tobytes()], pa.binary())], ["part", "branch", "counts"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, alignment in aligned_blocks(worker_encoders(files), batch):
                place = places.value.places(alignment.pairs())
                np.add.at(total, place[place >= 0], 1)
        branch = TaskContext.get().partitionId() % BRANCHES
        for part in range(0, size, PART):
            if total[part:part + PART].any():
                yield packed(part, branch, total[part:part + PART])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(2)):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_py(), np.int64)
        for part, counts in total.items():
            yield packed(part, 0, counts)

    vectors = tokens.select("a", "b").mapInArrow(counted, kind)
    for keys in (("part", "branch"), ("part",)):
        vectors = vectors.repartition(*keys).mapInArrow(summed, kind)
    result, seen = np.zeros(size, np.int64), set()
    for row in vectors.collect():
        if row["part"] in seen:
            raise ValueError("a part of the counts was summed in two places")
        seen.add(row["part"])
        counts = np.frombuffer(row["counts"], np.int64)
        result[row["part"]:row["part"] + len(counts)] = counts
    return result


@dataclass
class LinkTable:
    """Counts of hashed pairs, and whether each is the highest of its B id."""

    places: PairHash
    counts: np.ndarray
    best: np.ndarray

    @staticmethod
    def of(places: PairHash, counts: np.ndarray) -> LinkTable:
        b = (places.pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        highest = np.zeros(int(b.max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, b, counts)
        return LinkTable(places, counts, counts == highest[b])


RESULT = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def with_links(tokens: DataFrame, files: Broadcast, table: Broadcast, last: bool) -> DataFrame:
    """The result columns of ``tokens``; counts add to those that an earlier slice gave.

    Before the ``last`` slice the token ids are handed on instead of the groups.
    """
    before = [c for c in RESULT[4:] if c in tokens.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders, links = worker_encoders(files), table.value
        for batch in (b.slice(start, 1024) for b in batches for start in range(0, b.num_rows, 1024)):
            numbers = np.zeros((len(RESULT), batch.num_rows), np.int64)
            groups = np.full(batch.num_rows, "", object)
            for rows, found in aligned_blocks(encoders, batch):
                place = links.places.places(found.pairs())
                known = place >= 0
                numbers[:, rows] = [found.n_a, found.n_b, found.per_document(found.ends_a & found.ends_b),
                                    found.per_document(np.ones(len(place))),
                                    found.per_document(known & links.best[place]),
                                    found.per_document(np.where(known, links.counts[place], 0))]
                if last:
                    groups[rows] = found.groups()
            for c in before:
                numbers[RESULT.index(c)] += batch.column(c).to_numpy()
            handed_on = [pa.array(groups, pa.string())] if last else [batch.column("a"), batch.column("b")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, numbers), *handed_on], columns)

    columns = ["id", *RESULT, *(["groups"] if last else ["a", "b"])]
    kind = ", ".join([f"id {tokens.schema['id'].dataType.simpleString()}", *(f"{c} long" for c in RESULT),
                      "groups string" if last else "a binary, b binary"])
    return tokens.mapInArrow(run, kind)


def aligned_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str = "doc_id",
                   text_col: str = "text", slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """One row per document: how its tokens align, and how common its links are.

    A encodes a blank and the text, B the text, before which it puts a blank
    itself.  ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and
    ``n_links`` links; ``n_best`` counts the links whose pair is linked as
    often in the corpus as any pair of its B id, and ``count_sum`` adds up the
    corpus counts of all links.  ``groups`` has the ids as text,
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those that either
    tokenizer does not give back exactly, have no tokens: zeros and an empty
    text.  Ids may be null or repeat; every row counts.

    Lookups take ``slice_pairs`` pairs at a time, so their memory does not
    grow with the corpus; the stored ids are read twice more for each further
    slice.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    with open(tokenizer_a, encoding="utf-8") as a, open(tokenizer_b, "rb") as b:
        files = context.broadcast((a.read(), b.read()))
    tokens = encoded(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), files)
    pairs = distinct_pairs(tokens, files)
    slices = max(1, -(-pairs.count() // slice_pairs))
    # All pairs of a B id are in one slice, which therefore knows its highest count.
    number = F.pmod(F.xxhash64(F.col("pair").bitwiseAND(0xFFFFFFFF)), F.lit(slices))
    result = tokens
    for n in range(slices):
        own = pairs.where(number == n).toArrow().column("pair").to_numpy().astype(np.uint64)
        places = context.broadcast(PairHash(own))
        table = context.broadcast(LinkTable.of(places.value, link_counts(tokens, files, places)))
        last = n == slices - 1
        result = with_links(result, files, table, last)
        if not last:
            result = stored(result.select("id", "a", "b", *RESULT[4:]), "aligned-documents")
    return result.withColumnRenamed("id", id_col)
