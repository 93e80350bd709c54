"""Turn raw documents into a clean, encoded training corpus, stage by stage.

Each stage takes the documents that the one before it kept and works on all
of them.  ``run`` writes every stage's result as Parquet to the shared
checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicentre.llm import bpe, decontaminate, line_dedup, minhash_dedup, quality, queries
from epicentre.session import stored
from epicentre.sources.tables import read_table

LEAST_QUALITY = 0.3
# Words from which a line counts as a passage of its own, not as a heading or a notice.
PASSAGE_WORDS = 50


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.accepted(docs, model, LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that ten or more share; the first document keeps them."""
    return sized(line_dedup.without_repeated_lines(docs, min_docs=10, keep_first=True, only_changed_text=True))


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is one, of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, and every long line once.

    Long lines go last: a copy that had lost them would no longer be like its
    original, and the rest of it would stay.
    """
    kept = stored(minhash_dedup.without_near_duplicates(docs), "without-near-copies")
    return sized(line_dedup.without_repeated_lines(
        kept, min_docs=2, min_words=PASSAGE_WORDS, keep_first=True, only_changed_text=True))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of the benchmark."""
    return decontaminate.decontaminated(docs, read_table(spark, tables_dir, "benchmark"), length=10)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encoded(docs, queries.tokenizer_path()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("drop_low_quality", drop_low_quality),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded corpus made from the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
