"""The corpus pipeline on planted rows and on odd input."""

import corpus_pipeline

from epicentre.session import stored


def staged(spark, docs, tables_dir):
    """What every stage keeps, by its name."""
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, tables_dir), name)
        if stage is not corpus_pipeline.encode:
            assert docs.columns == columns
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    return kept


def test_stages_take_effect(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").selectExpr("*", "1 AS n_lines", "'x' AS id", "2 AS hash")
    clean = docs.where("doc_id = 1").first()["text"]
    leak = spark.read.parquet(f"{sf01}/benchmark.parquet").where("item_id = 0").first()["text"]
    planted = spark.createDataFrame(
        # Made-up rows: an exact copy, a leak, a shared line, and no text or id.
        [(900001, clean), (900002, f"{clean[:200]}\n{leak}"), (900003, None), (None, clean[:300])]
        + [(910000 + n, f"Shared line of many pages\n{clean[n * 7:n * 7 + 30]} {n}") for n in range(12)],
        "doc_id long, text string").selectExpr("*", "'en' lang", "'s' source", "1L n_chars", "1 n_lines", "'x' id", "2 hash")
    kept = staged(spark, docs.unionByName(planted), sf01)
    bad = {r["doc_id"] for r in spark.read.parquet(f"{sf01}/labels.parquet").where("quality = 0").collect()}
    assert len(bad & kept["drop_low_quality"].keys()) < 0.1 * len(bad)
    assert len(kept["drop_low_quality"]) > 0.8 * docs.count()
    assert 1 in kept["drop_near_copies"] and 900001 not in kept["drop_near_copies"]
    assert 900002 in kept["drop_near_copies"] and 900002 not in kept["drop_benchmark_leaks"]
    assert all(r["n_tokens"] == len(r["token_ids"]) for r in kept["encode"].values())


def test_long_lines_stay_once_and_copies_go_whole(spark, sf001):
    def line(name, words):
        return " ".join(f"{name}{n}" for n in range(words))

    # Made-up documents: two that share only a passage and a heading, and a copy of the first.
    passage, heading = line("shared", 60), line("heading", 5)
    first = "\n".join([heading, passage, line("a", 40), line("b", 40)])
    docs = spark.createDataFrame([(1, first), (2, "\n".join([heading, line("c", 80), passage])), (3, first)],
                                 "doc_id long, text string")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_copies):
        docs = stored(stage(spark, docs, sf001), "stage")
    assert {r["doc_id"]: r["text"] for r in docs.collect()} == {1: first, 2: f"{heading}\n{line('c', 80)}"}


def test_no_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    assert all(not rows for rows in staged(spark, docs, sf001).values())
