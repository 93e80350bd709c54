"""Shards: whole, gapless, balanced, equal texts together."""

import collections
import zlib

from epicentre.llm import queries
from epicentre.llm.sharding import sharded


def check_slots(rows):
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    for own in slots.values():
        assert sorted(own) == list(range(len(own)))


def test_documents_are_balanced_and_groups_stay_together(spark, sf01):
    rows = queries.balanced_shards(spark, sf01).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    check_slots(rows)
    size, shard_of = collections.Counter(), {}
    copies = collections.Counter(texts.values())
    capacity = sum(r["size"] for r in rows) / 40
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["size"] == len(text.encode()) + 16 and r["text_crc32"] == zlib.crc32(text.encode())
        size[r["shard"]] += r["size"]
        assert shard_of.setdefault(text, r["shard"]) == r["shard"] or copies[text] * r["size"] > capacity
    mean = sum(size.values()) / 40
    assert len(size) == 40 and max(size.values()) < 1.05 * mean and min(size.values()) > 0.95 * mean


def test_hot_group_is_dealt_out(spark):
    docs = [(n, "the same text again and again") for n in range(4000)] + [(n, f"text {n} " * 5) for n in range(4000, 8000)]
    docs += [(None, None), (None, None), (1, "the same text again and again")]
    rows = sharded(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS shard"), 8).collect()
    assert len(rows) == len(docs)
    check_slots(rows)
    count, size = collections.Counter(r["shard"] for r in rows), collections.Counter()
    for r in rows:
        size[r["shard"]] += r["size"]
    assert max(count.values()) < 1.1 * min(count.values()) and max(size.values()) < 1.1 * min(size.values())


def test_empty_table(spark):
    assert sharded(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0
