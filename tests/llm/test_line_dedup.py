"""Removal of shared lines against a plain count over all lines."""

import collections
import hashlib
import os

import pytest

from epicentre.llm import queries
from epicentre.llm.line_dedup import without_repeated_lines

WHITE = " \t\n\r\x0b\x0c"


def keys_of(text):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = str.maketrans(upper, upper.lower())
    return [line.strip(WHITE).translate(lower) for line in (text or "").split("\n")]


def brute(docs, min_docs, min_chars=1):
    seen = collections.Counter(k for _, t in docs for k in set(keys_of(t)) if len(k) >= min_chars)
    out = {}
    for n, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys_of(text)) if seen[key] < min_docs or len(key) < min_chars]
        out[n] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


# Made-up lines: blanks at the ends, letter case, non-ASCII white space and letters.
ODD = [(0, "Top\n a line \nown 0"), (1, "A LINE\n\nown 1"), (2, "a line\na line"), (3, None), (4, ""),
       (5, "a line \nÉtude"), (6, "étude\nx"), (7, "x\nx\r\n X"), (8, "\n\n"), (9, "x")]


@pytest.mark.parametrize("min_chars", [1, 2])
def test_matches_plain_count(spark, min_chars):
    docs = spark.createDataFrame([(n, t, "k", 7) for n, t in ODD],
                                 "doc_id long, text string, key string, n_lines int")
    rows = without_repeated_lines(docs, 3, min_chars).collect()
    found = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"] or "") for r in rows}
    assert found == brute(ODD, 3, min_chars)
    assert {r["key"] for r in rows} == {"k"}


def test_keeps_first_occurrence(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in without_repeated_lines(docs, 3, keep_first=True).collect()}
    assert found[0] == "Top\n a line \nown 0" and found[1] == "\nown 1" and found[2] == ""
    assert found[6] == "étude\nx" and found[7] == "" and found[3] is None


def test_only_lines_of_enough_words(spark):
    long, short = " ".join("abcdef"), "one two three four  five"
    docs = spark.createDataFrame([(n, f"{long}\n{short}\n{n}") for n in range(2)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in without_repeated_lines(docs, 2, min_words=6, keep_first=True).collect()}
    assert found == {0: f"{long}\n{short}\n0", 1: f"{short}\n1"}


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "a\nc"), (None, None)], "doc_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["text"] or "", r["n_dropped"]) for r in without_repeated_lines(docs, 3).collect())
    assert rows == [(0, "", 0), (0, "c", 1), (1, "b", 1), (1, "b", 1)]
    assert without_repeated_lines(docs.limit(0), 3).count() == 0


def test_whole_documents_table(spark, sf01):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).collect()]
    expected = brute(docs, 10)
    rows = queries.drop_common_lines(spark, sf01).collect()
    assert len(rows) == len(docs) and any(r["n_dropped"] for r in rows)
    for r in rows:
        n_lines, n_dropped, text = expected[r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"]) == (n_lines, n_dropped)
        assert r["kept_sha256"] == hashlib.sha256(text.encode()).hexdigest()
