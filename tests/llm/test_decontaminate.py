"""Benchmark windows in documents against a plain scan."""

import hashlib
import re

from epicentre.llm import queries
from epicentre.llm.decontaminate import decontaminated, report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute(text, items, length):
    own, hit, found = words(text), set(), set()
    places = {}
    for n in range(len(own)):
        places.setdefault(own[n], []).append(n)
    for item, body in items:
        w = words(body)
        for s in range(max(1, len(w) - length + 1) if w else 0):
            window = w[s:s + length]
            for at in places.get(window[0], []):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


# Made-up passages: short items, repeated items, odd letters, overlapping windows.
ITEMS = [(1, "One two three, four five"), (2, "É x"), (3, None), (4, "..."), (5, "one TWO three four"), (10, "É x"), (None, "gone")]
DOCS = [(1, "Say: one-two THREE four five six"), (2, "one two three four"), (3, None), (4, ""), (5, "é x É X É x x"),
        (6, "three four five one two three"), (2, "one two three four"), (None, "one two three four five")]


def test_matches_plain_scan(spark):
    docs = spark.createDataFrame([(n, t, 1, "w") for n, t in DOCS], "doc_id long, text string, hash int, w string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = sorted(((r["doc_id"] or 0, r["n_words"], r["n_hit"], r["items"]) for r in report(docs, items, 3).collect()))
    known = [(i, t) for i, t in ITEMS if i is not None]
    assert rows == sorted((n or 0, *brute(t, known, 3)) for n, t in DOCS)
    kept = decontaminated(docs, items, 3).collect()
    assert sorted(r["doc_id"] for r in kept) == [3, 4] and kept[0]["w"] == "w"
    cut = {r["doc_id"]: r["text"] for r in decontaminated(docs, items, 3, remove="spans").collect()}
    assert words(cut[1]) == ["say", "six"] and cut[3] is None and words(cut[5]) == ["é", "x", "x"]


def test_no_documents_and_no_items(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert report(docs.limit(0), items).count() == 0
    assert decontaminated(docs, items.limit(0)).count() == len(DOCS)


def test_whole_tables(spark, sf01):
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf01}/benchmark.parquet").collect()]
    found = {r["doc_id"]: r for r in queries.benchmark_overlap(spark, sf01).collect()}
    docs = spark.read.parquet(f"{sf01}/documents.parquet").collect()
    assert len(found) == len(docs) and any(r["contaminated"] for r in found.values())
    for doc in docs:
        n_words, n_hit, names = brute(doc["text"], items, 10)
        r = found[doc["doc_id"]]
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (n_words, n_hit, len(names))
        assert r["items_sha256"] == hashlib.sha256(",".join(names).encode()).hexdigest()
