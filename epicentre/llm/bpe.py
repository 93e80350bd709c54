"""Byte-pair encoding and decoding of whole documents.

The encoder follows a tokenizer file whose model marks word ends (the kind
that lower-cases and drops white space).  White space never lies inside a
token, and neither do most pairs of neighbouring symbols: of all pairs only
those found inside some vocabulary entry can ever be merged.  Every other
pair is a certain cut.  A text is therefore split at white space and at such
pairs, the fragments are encoded independently, and their ids concatenated;
the result equals encoding the whole text at once.  Fragments repeat a great
deal, so each Python worker remembers the ones it has seen.
"""

from __future__ import annotations

import hashlib
import json
import operator
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from epicentre.llm.samples import in_use
from epicentre.session import ship_package

# Words, and pieces of them, a worker remembers before it starts afresh.
REMEMBERED = 500_000
REMEMBERED_PIECES = 200_000
# ASCII and the accented Latin letters, which have one form each.
LATIN_END = 0x17F
LATIN = regex.compile(r"[\x21-\x7E\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u017E]+")


class FragmentEncoder:
    """Encodes words with the vocabulary and merges of a tokenizer file."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        if model.get("end_of_word_suffix") is None or parts["decoder"] is not None:
            raise ValueError("a tokenizer file with word-end marks and no decoder is needed")
        self.suffix = model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.whole = Tokenizer.from_str(spec)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.final = BPE(model["vocab"], merges, end_of_word_suffix=self.suffix)
        self.inner = BPE(model["vocab"], merges)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in parts["added_tokens"])
                                     or r"(?!)")
        self.id_type = "H" if self.whole.get_vocab_size() <= 1 << 16 else "I"
        self.names = {i: t for t, i in self.whole.get_vocab(with_added_tokens=True).items()}
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        joined = set()
        for token in model["vocab"]:
            symbols = token.removesuffix(self.suffix)
            joined.update(map(operator.add, symbols, symbols[1:]))
        self.joined = joined
        # How the vocabulary writes the bytes of Latin letters as symbols.
        self.symbols = {}
        for letter in filter(str.isalpha, map(chr, range(0x80, LATIN_END + 1))):
            piece = self.whole.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            self.symbols.update(zip(letter.encode(), piece))
        self.pieces: dict[str, tuple[int, ...]] = {}

    def fragments(self, piece: str) -> list[str]:
        """``piece`` cut wherever two neighbouring symbols share no token."""
        joined, out, start = self.joined, [], 0
        if joined.issuperset(map(operator.add, piece, piece[1:])):
            return [piece]
        for at in range(1, len(piece)):
            if piece[at - 1:at + 1] not in joined:
                out.append(piece[start:at])
                start = at
        out.append(piece[start:])
        return out

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        ids = self.pieces.get(piece)
        if ids is None:
            *inner, last = self.fragments(piece)
            ids = tuple([t.id for part in inner for t in self.inner.tokenize(part)]
                        + [t.id for t in self.final.tokenize(last)])
            if len(self.pieces) >= REMEMBERED_PIECES:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def word_ids(self, word: bytes) -> list[int]:
        """Token ids of one word, a run of bytes without ASCII white space."""
        text = word.decode()
        if not text.isalpha() and self.special.search(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        if text.isprintable() and (text.isascii() or LATIN.fullmatch(text)):
            # Nothing here composes, so lower-casing is all that normalising does.
            pieces = [text.lower()] if text.isalpha() else self.split.findall(text.lower())
            if not text.isascii():
                pieces = [p if p.isascii() else p.encode().decode("latin-1").translate(self.symbols)
                          for p in pieces]
        else:
            normal = self.whole.normalizer.normalize_str(text)
            pieces = [p for p, _ in self.whole.pre_tokenizer.pre_tokenize_str(normal)]
        if len(pieces) == 1:
            return self.piece_ids(pieces[0])
        return [i for piece in pieces for i in self.piece_ids(piece)]


class Remembered(dict):
    """Values of words, computed when first asked for; cleared when too many."""

    def __init__(self, value: Callable[[bytes], Any]):
        super().__init__()
        self.value = value

    def __missing__(self, word: bytes) -> Any:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = self.value(word)
        return value

    def clear(self) -> None:
        """Forget all words, and the encoder's pieces of them."""
        super().clear()
        self.value.args[0].pieces.clear()


_ENCODERS: dict[int, FragmentEncoder] = {}
_MEMORIES: dict[tuple[int, str], Remembered] = {}


def worker_encoder(spec: Broadcast) -> FragmentEncoder:
    """This worker's encoder for a broadcast tokenizer file."""
    key = hash(spec.value)
    if key not in _ENCODERS:
        _ENCODERS[key] = FragmentEncoder(spec.value)
    return _ENCODERS[key]


def worker_memory(spec: Broadcast, value: Callable[[FragmentEncoder, bytes], Any]) -> Remembered:
    """What this worker remembers of ``value(encoder, word)``, kept between tasks."""
    key = (hash(spec.value), value.__name__)
    if key not in _MEMORIES:
        _MEMORIES[key] = Remembered(partial(value, worker_encoder(spec)))
    in_use(_MEMORIES[key])
    return _MEMORIES[key]


def broadcast_tokenizer(df: DataFrame, path: str) -> Broadcast:
    """The tokenizer file at ``path``, read here and sent to every executor."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def text_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document with digests of its token ids and of their decoding.

    ``n_tokens``; ``ids_sha256`` of the decimal ids joined by blanks;
    ``decoded_sha256`` of the decoded text, the tokens joined by blanks.  A
    null text counts as empty, and an empty text has no tokens.  Ids may be
    null or repeat; each row is encoded on its own.
    """
    return _over_words(docs, tokenizer_path, _digests, _written,
                       "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col, text_col)


def encoded(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``token_ids`` (empty for a null text)."""
    return _over_words(docs, tokenizer_path, _arrays, packed_word, "token_ids array<int>",
                       id_col, text_col)


def decoded(tokens: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
            ids_col: str = "token_ids") -> DataFrame:
    """One row per document: its id and the ``text`` its token ids decode to.

    Null ids decode to null, no ids to an empty text.
    """
    ship_package(tokens.sparkSession)
    spec = broadcast_tokenizer(tokens, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = worker_encoder(spec).names
        for batch in batches:
            texts = [None if ids is None else " ".join([names[i] for i in ids])
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             ["id", "text"])

    kind = tokens.schema[id_col].dataType.simpleString()
    return (tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
                  .mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col))


def _over_words(docs, tokenizer_path, rows, value, columns, id_col, text_col) -> DataFrame:
    """Apply ``rows(memory, texts)`` to every batch of documents."""
    ship_package(docs.sparkSession)
    spec = broadcast_tokenizer(docs, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = worker_memory(spec, value)
        for batch in batches:
            found = rows(memory, (text.as_py() or b"" for text in batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns],
                                             ["id", *found.schema.names])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
                .mapInArrow(run, f"id {kind}, {columns}").withColumnRenamed("id", id_col))


def _written(encoder: FragmentEncoder, word: bytes) -> tuple[bytes, bytes] | None:
    """A word's ids in decimal and its tokens, both joined by blanks."""
    ids = encoder.word_ids(word)
    names = encoder.names
    return (" ".join(map(str, ids)).encode(), " ".join([names[i] for i in ids]).encode()) if ids else None


def _digests(memory: Remembered, texts: Iterator[bytes]) -> pa.RecordBatch:
    counts, ids_sha, text_sha = [], [], []
    for text in texts:
        found = list(filter(None, map(memory.__getitem__, text.split())))
        ids = b" ".join([pair[0] for pair in found])
        counts.append(ids.count(b" ") + 1 if found else 0)
        ids_sha.append(hashlib.sha256(ids).hexdigest())
        text_sha.append(hashlib.sha256(b" ".join([pair[1] for pair in found])).hexdigest())
    return pa.RecordBatch.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
        ["n_tokens", "ids_sha256", "decoded_sha256"])


def packed_word(encoder: FragmentEncoder, word: bytes) -> bytes:
    """A word's token ids as unsigned integers of ``encoder.id_type``."""
    return array(encoder.id_type, encoder.word_ids(word)).tobytes()


def _arrays(memory: Remembered, texts: Iterator[bytes]) -> pa.RecordBatch:
    kind = memory.value.args[0].id_type
    rows = [np.frombuffer(b"".join(map(memory.__getitem__, text.split())), kind) for text in texts]
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate([*rows, np.zeros(0, kind)]).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, values)], ["token_ids"])
