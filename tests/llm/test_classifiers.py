"""Held-out accuracy of language and quality predictions, and odd texts."""

import zlib

import numpy as np

from epicentre.llm import language_id, quality, queries
from epicentre.llm.samples import labelled_sample


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_languages_of_held_out_documents(spark, sf01):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = queries.languages(spark, sf01).collect()
    assert len(rows) == len(truth)
    assert all(r["held_out"] == (fold(r["doc_id"], 3) == 1) and 0 <= r["score"] <= 1 for r in rows)
    held = [r["lang_pred"] == truth[r["doc_id"]] for r in rows if r["held_out"]]
    assert np.mean(held) > 0.98


def test_language_of_odd_texts(spark):
    # Made-up rows: no text, no letters, unseen words, a missing language.
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "the", None),
            (5, "12 !? \n", "fr"), (None, "THE, cattle", "en"), (6, "", "fr"), (7, "chatte", "fr"), (7, "日本", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, lang_pred string")
    model = language_id.trained(docs.where("doc_id < 6"))
    found = {(r["doc_id"], r["lang_pred"]) for r in language_id.predicted(docs, model).collect()}
    assert {(1, "en"), (2, "fr"), (3, "und"), (4, "en"), (5, "und"), (6, "und"), (None, "en"), (7, "fr")} <= found
    nothing = language_id.trained(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.predicted(docs, nothing).collect()} == {"und"}
    assert language_id.predicted(docs.limit(0), model).count() == 0


def test_quality_of_held_out_documents(spark, sf1):
    truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf1}/labels.parquet").collect()}
    rows = queries.quality_scores(spark, sf1).collect()
    assert all(r["predicted"] == (r["score"] >= 0.3) and r["held_out"] == (fold(r["doc_id"], 5) == 0) for r in rows)
    held = [(truth[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and r["doc_id"] in truth]
    good = np.mean([p for t, p in held if t == 1])
    bad = np.mean([1 - p for t, p in held if t == 0])
    print("kept of good", good, "rejected of bad", bad)
    assert good > 0.97 and bad > 0.85


def test_quality_of_odd_texts(spark):
    # Made-up rows: missing texts and labels, repeated rows.
    docs = spark.createDataFrame([(1, "a b", 1), (2, None, 0), (3, "", None), (3, "", None), (None, "x!! " * 9, 0)],
                                 "doc_id long, text string, label int")
    for table in (docs, docs.where("label > 5"), docs.limit(0)):
        model = quality.trained(docs, table, "label")
        scores = [r["score"] for r in quality.scored(docs, model).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert quality.scored(docs.limit(0), model).count() == 0


def test_small_language_keeps_its_words_beside_a_large_one(spark):
    # Made-up words: a language of 3 documents beside one of 300 with far more frequent words.
    rows = [(n, " ".join(f"big{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)), "aa") for n in range(300)]
    rows += [(1000 + n, "kleen woord daar", "bb") for n in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.trained(docs, most_words=10)
    asked = spark.createDataFrame([(1, "kleen daar"), (2, "bigaa bigba")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.predicted(asked, model).collect()} == {1: "bb", 2: "aa"}


def test_training_rows_are_chosen_without_moving_texts(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    own = labelled_sample(labels.select("doc_id", "quality"), "quality", "doc_id", 50)
    counts = {r["quality"]: r["count"] for r in own.groupBy("quality").count().collect()}
    assert all(20 < n < 90 for n in counts.values())
    assert docs.join(own, "doc_id").count() <= sum(counts.values())
