"""Jobs that apply each text operator to whole tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicentre.llm import (alignment, bpe, decontaminate, embedding_dedup, language_id, line_dedup,
                           quality, secret_scan, sharding, token_files, warc)
from epicentre.llm.samples import in_fold, labelled_sample
from epicentre.session import fresh_work_dir
from epicentre.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def tokenizer_path(file: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, write them as binary records and digest what the files hold."""
    folder = fresh_work_dir(spark, "token-files")
    manifest = token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), tokenizer_path(), folder, END_OF_DOCUMENT)
    return token_files.read_token_files(manifest, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def encode_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.text_digests(read_table(spark, tables_dir, "documents"), tokenizer_path())


def drop_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines found in ten documents or more go; digests of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in forty shards of nearly equal size."""
    return sharding.sharded(read_table(spark, tables_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of the benchmark."""
    found = decontaminate.report(read_table(spark, tables_dir, "documents"),
                                 read_table(spark, tables_dir, "benchmark"), length=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and the places of all."""
    found = secret_scan.secrets(read_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("known", lambda s, k=k: s["kind"] == k)).cast("long").alias(f"n_{name}")
              for k, name in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.written("known"), 256).alias("base_sha256"),
                        secret_scan.written("spans").alias("spans"))


def quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> quality.QualityModel:
    """A quality model from about 5,000 documents of each label, outside the held-out fifth of the ids.

    They are chosen from the labels alone, by a hash of the id, so that no
    text moves for it; their ids are few enough to be broadcast.
    """
    own = labelled_sample(labels.where(~in_fold(doc_id, 5, 0)).select(doc_id, "quality"), "quality", doc_id, 5000)
    return quality.trained(docs, docs.select(doc_id, "text").join(F.broadcast(own), doc_id), "quality")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for testing."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.scored(docs, model).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out for testing."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.trained(docs.where(~in_fold("doc_id", 3, 1)))
    return language_id.predicted(docs, model).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, counted and grouped."""
    return embedding_dedup.similar_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.95)


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how common their links are."""
    found = alignment.aligned_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER_FILE),
                                     tokenizer_path(PIECE_TOKENIZER_FILE))
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(
        F.sha2(F.col("groups").cast("binary"), 256))).drop("groups")


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, equal ones as revisits, and list what the archives hold."""
    warc.register(spark)
    folder = fresh_work_dir(spark, "web-archive")
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.archived(read_table(spark, tables_dir, "pages"), now).write.format("warc").mode("append").save(folder)
    records = (spark.read.format("warc").option("verify", "true")
                    .schema("record_id string, record_type string, payload_digest string, refers_to string, "
                            "payload_bytes long").load(folder)
                    .where(F.col("record_type").isin("response", "revisit")))
    page_id = [F.element_at(F.split(c, ":"), -1).cast("long") for c in ("record_id", "refers_to")]
    return records.select(page_id[0].alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page_id[1].alias("refers_to"))
