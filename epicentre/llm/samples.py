"""Bounded samples of labelled documents, and words as row numbers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def labelled_sample(docs: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, all of a rare one, chosen by a hash of ``key``.

    The same keys are chosen whatever the order or partitioning of the rows.
    Labels are few, such as languages or grades.
    """
    counts = {r[label]: r["count"] for r in docs.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return docs.limit(0)
    share = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, per_label / n)))])
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return docs.where(F.col(label).isNotNull() & (place < F.element_at(share, F.col(label))))


def in_fold(doc_id: str, folds: int, fold: int):
    """Whether crc32 of the id as text falls into ``fold`` of ``folds``; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast(StringType()).cast("binary")) % folds == fold, F.lit(False))


_IN_USE: list[dict] = []


def in_use(memory: dict) -> None:
    """Make room for ``memory``: forget what this worker remembers for other operators.

    Spark keeps Python workers between tasks and jobs, so such memories would
    add up in a long session.
    """
    if not _IN_USE or _IN_USE[0] is not memory:
        for other in _IN_USE:
            other.clear()
        _IN_USE[:] = [memory]


class WordRows(dict):
    """Row numbers of words in a growing matrix of their values."""

    def __init__(self, value: Callable[[bytes], np.ndarray], width: int, most: int = 300_000):
        super().__init__()
        self.value, self.most = value, most
        self.matrix = np.zeros((1024, width), np.float32)

    def __reduce__(self):
        return WordRows, (self.value, self.matrix.shape[1], self.most)

    def __missing__(self, word: bytes) -> int:
        row = len(self)
        if row == len(self.matrix):
            self.matrix = np.concatenate([self.matrix, np.zeros_like(self.matrix)])
        self.matrix[row] = self.value(word)
        self[word] = row
        return row

    def rows(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.most:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))
