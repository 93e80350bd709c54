"""Find and remove benchmark passages in training documents.

The benchmark's word windows become a hash table that every task gets; each
window of a document is hashed and looked up while the document is scanned,
and a hit counts only if the words themselves agree.  Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicentre.operators.sizing import maybe_broadcast

# A word is a run of ASCII letters and digits and of all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Words of a window that its hash covers; all of them are compared after a hit.
HASHED_WORDS = 4


def words(text: str | Column) -> Column:
    """The words of a text with A-Z in lower case; null has none."""
    text = F.col(text) if isinstance(text, str) else text
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def window_hash(of: Column, at: Column, length: int) -> Column:
    """Hash that finds a window of ``length`` words at position ``at``, from its first words."""
    return F.xxhash64(*[F.get(of, at + n) for n in range(min(length, HASHED_WORDS))])


def windows(items: DataFrame, length: int, item_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows (``window``, ``span``) of the items, each with the ``items`` that hold it.

    A window is ``length`` consecutive words; an item with fewer words, but
    not none, is one window.
    """
    per_item = items.select(F.col(item_id).alias("item"), words(text_col).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - length + 1))
    return (per_item.select("item", "w", F.explode(starts).alias("at"))
                    .select("item", F.slice("w", F.col("at"), F.lit(length)).alias("window"))
                    .groupBy("window").agg(F.collect_set("item").alias("items"))
                    .select("window", F.size("window").alias("span"), "items"))


def benchmark_hits(docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", item_id: str = "item_id") -> DataFrame:
    """One row per document text with hits: ``id``, ``hash``, ``spans``, ``items``.

    ``spans`` are the places (first word, words) of all occurring windows in
    order, ``items`` the items they belong to.  ``hash`` tells apart different
    texts that share an id; equal rows give one row.  Null and empty texts
    and items have no windows.
    """
    known = windows(items, length, item_id).cache()
    spans = sorted(r["span"] for r in known.select("span").distinct().collect())
    own = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), words(text_col).alias("w"))
    found = None
    for span in spans or [length]:
        table, _ = maybe_broadcast(known.where(F.col("span") == span).select(
            window_hash(F.col("window"), F.lit(0), span).alias("h"), "window", "items"),
            entries=F.size("items") + span)
        # An outer explode, since the planner guards an inner one by a filter that splits every text anew.
        scanned = own.select("id", "hash", "w", F.explode_outer(
            F.when(F.size("w") >= span, F.sequence(F.lit(0), F.size("w") - span))).alias("at"))
        hits = (scanned.withColumn("h", window_hash(F.col("w"), F.col("at"), span)).join(table, "h")
                       .where(F.slice("w", F.col("at") + 1, F.lit(span)) == F.col("window"))
                       .select("id", "hash", F.struct("at", F.lit(span).alias("span")).alias("place"), "items"))
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("id", "hash").agg(
        F.array_sort(F.collect_set("place")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def words_hit(spans: Column) -> Column:
    """How many words lie inside any of the ordered spans."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, zero, lambda s, x: F.struct(
        F.greatest(s["end"], x["at"] + x["span"]).alias("end"),
        (s["n"] + F.greatest(F.lit(0), x["at"] + x["span"] - F.greatest(s["end"], x["at"]))).alias("n")),
        lambda s: s["n"])


def with_hits(docs: DataFrame, items: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with the columns of their hits as ``__spans`` and ``__items`` (null: none)."""
    hits = benchmark_hits(docs, items, length, id_col, text_col).select(
        F.col("id").alias("__id"), F.col("hash").alias("__hash"),
        F.col("spans").alias("__spans"), F.col("items").alias("__items"))
    return docs.join(hits, F.col(id_col).eqNullSafe(F.col("__id"))
                     & (F.xxhash64(text_col) == F.col("__hash")), "left").drop("__id", "__hash")


def report(docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Per document: its words, the words hit, and the ``items`` found (as text, sorted)."""
    narrow = docs.select(F.col(id_col), F.col(text_col))
    found = with_hits(narrow, items, length, id_col, text_col)
    names = F.array_sort(F.transform("__items", lambda i: i.cast("string")))
    return found.select(
        id_col, F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(words_hit(F.col("__spans")), F.lit(0)).alias("n_hit"),
        F.coalesce(names, F.array().cast("array<string>")).alias("items"))


def decontaminated(docs: DataFrame, items: DataFrame, length: int = 10, remove: str = "documents",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without benchmark passages.

    ``remove="documents"`` leaves out every document with a hit;
    ``remove="spans"`` keeps it without the words that were hit.  Other
    documents and all columns stay as they are.
    """
    found = with_hits(docs, items, length, id_col, text_col)
    if remove == "documents":
        return found.where(F.col("__spans").isNull()).select(*[f"`{c}`" for c in docs.columns])
    hit = F.flatten(F.transform("__spans", lambda s: F.sequence(s["at"], s["at"] + s["span"] - 1)))
    own, between = F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0)), F.split(text_col, WORD, -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), hit)
    cut = F.concat(F.array_join(F.transform(
        left, lambda n: F.concat(F.get(between, n), F.get(own, n))), ""), F.element_at(between, -1))
    text = F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(cut).alias(text_col)
    return found.select(*[text if c == text_col else F.col(f"`{c}`") for c in docs.columns])
