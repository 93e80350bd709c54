"""Tell the language of a document, word by word.

A word known from training scores each language by the logarithm of its
frequency there.  An unseen word falls back to the character n-grams that it
shares with known words, the longest first, and to shorter ones where none is
known.  The scores of all words of the text are added.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicentre.llm.samples import WordRows, in_use, labelled_sample
from epicentre.session import ship_package

LONGEST_GRAM = 5
UNKNOWN = "und"


def letters(word: bytes) -> str:
    """The letters of a word in lower case."""
    text = word.decode().lower()
    return text if text.isalpha() else "".join(filter(str.isalpha, text))


def grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[n:n + length] for n in range(len(marked) - length + 1)]


class LanguageModel:
    """Log frequencies by language of known words and of their n-grams."""

    def __init__(self, languages: list[str], counts: list[tuple[str, str, int]]):
        self.languages = languages
        place = {name: n for n, name in enumerate(languages)}
        words, parts = defaultdict(Counter), [defaultdict(Counter) for _ in range(LONGEST_GRAM + 1)]
        for word, lang, n in counts:
            words[word][place[lang]] += n
            for length in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, length):
                    parts[length][gram][place[lang]] += n
        self.words = self.logs(words)
        self.parts = [self.logs(part) for part in parts]
        self.seen = WordRows(self.value, len(languages) + 1)

    def logs(self, table: dict[str, Counter]) -> dict[str, np.ndarray]:
        """Smoothed log frequency of every entry by language."""
        total = np.full(len(self.languages), float(len(table) + 1))
        for found in table.values():
            for lang, n in found.items():
                total[lang] += n
        result = {}
        for key, found in table.items():
            row = np.ones(len(self.languages))
            for lang, n in found.items():
                row[lang] += n
            result[key] = np.log(row / total).astype(np.float32)
        return result

    def value(self, word: bytes) -> np.ndarray:
        """The scores of a word, and whether it has letters."""
        text = letters(word)
        row = np.zeros(len(self.languages) + 1, np.float32)
        if text:
            row[:-1], row[-1] = self.score(text), 1
        return row

    def score(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return known
        for length in range(LONGEST_GRAM, 0, -1):
            found = [self.parts[length][g] for g in grams(word, length) if g in self.parts[length]]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.languages), np.float32)


def trained(docs: DataFrame, per_language: int = 2000, most_words: int = 20_000, text_col: str = "text",
            lang_col: str = "lang") -> LanguageModel:
    """A model of the languages in ``docs``, learned from rows with a language.

    Learns from about ``per_language`` documents of each language, and knows
    the ``most_words`` most frequent words of each; both bound the model, and
    no language takes another's words away.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[lang].update((text.as_py() or b"").split())
            merged = Counter()
            for lang, words in found.items():
                for word, n in words.items():
                    merged[letters(word), lang] += n
            rows = [(w, lang, n) for (w, lang), n in merged.items() if w]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([r[2] for r in rows], pa.int64())], ["word", "lang", "n"])

    sample = labelled_sample(docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")),
                             "lang", "text", per_language)
    counts = (sample.select("lang", F.col("text").cast("binary").alias("text"))
                    .mapInArrow(count, "word string, lang string, n long")
                    .groupBy("word", "lang").agg(F.sum("n").alias("n"))
                    .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
                    .where(F.col("rank") <= most_words).drop("rank").orderBy(F.desc("n"), "word", "lang").collect())
    return LanguageModel(sorted({r["lang"] for r in counts}), [tuple(r) for r in counts])


def predicted(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Per document its id, ``lang_pred`` and the ``score`` of that language, 0 to 1.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text for a model that learned no language.  Of languages that score alike
    the first in order of name is taken.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        width, memory = len(own.languages), own.seen
        in_use(memory)
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                rows = memory.rows((text.as_py() or b"").split())
                total = memory.matrix[rows].sum(axis=0, dtype=float)
                if width == 0 or total[-1] == 0:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(np.argmax(total[:-1]))
                names.append(own.languages[best])
                scores.append(float(1 / np.exp(total[:-1] - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
                .mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col))
