"""Links between vectors against all cosines in double precision."""

import numpy as np

from epicentre.llm import embedding_dedup, queries
from epicentre.llm.embedding_dedup import similar_vectors


def brute(rows, cosine=0.95):
    good = {n: np.array(v, float) for n, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    ids = list(good)
    x = np.stack([good[n] / np.linalg.norm(good[n]) for n in ids])
    near = x @ x.T >= cosine
    label = {n: n for n, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, n in enumerate(ids):
            low = min(label[ids[j]] for j in np.flatnonzero(near[i]))
            if low < label[n]:
                label[n], changed = low, True
    links = {n: int(near[i].sum()) - 1 for i, n in enumerate(ids)}
    return {n: (links.get(n, 0), label[n], label[n] == n) for n, _ in rows}


def found(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in df.collect()}


def test_matches_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PER_LIST", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base[rng.integers(0, 60, 500)] + rng.normal(size=(500, 16)) * rng.choice([0, 0.1, 0.25], (500, 1)),
                        base[:1] + rng.normal(size=(200, 16)) * 0.2]) * rng.choice([1e-3, 1, 50], (700, 1))
    rows = [(int(n), [float(v) for v in row]) for n, row in zip(rng.permutation(700), x)]
    # Made-up odd vectors: none, empty, zero, with missing and non-finite parts.
    rows += [(700, None), (701, []), (702, [0.0] * 16), (703, [None] + [1.0] * 15), (704, [float("nan")] * 16),
             (705, [float("inf")] + [0.0] * 15)]
    table = spark.createDataFrame([(n, v, 1) for n, v in rows], "vec_id long, embedding array<double>, links int")
    assert found(similar_vectors(table)) == brute(rows)


def test_uneven_variance_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PER_LIST", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    # Nearly all variance lies in 4 of 64 directions, so neighbours often lie across a list's border.
    spread = np.concatenate([np.ones(4), np.full(60, 0.03)])
    x = np.random.default_rng(4).normal(size=(1500, 64)) * spread
    rows = [(n, [float(v) for v in row]) for n, row in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(similar_vectors(table)) == brute(rows)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0])],
                                  "vec_id long, embedding array<float>")
    rows = sorted(map(str, [tuple(r) for r in similar_vectors(table).collect()]))
    assert rows == sorted(map(str, [(1, 2, 1, True), (1, 2, 1, True), (None, 0, None, True), (2, 2, 1, False), (3, 0, 3, True)]))
    assert similar_vectors(table.limit(0)).count() == 0


def test_whole_table(spark, sf01):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").collect()]
    assert found(queries.similar_embeddings(spark, sf01)) == brute(rows)


def test_comparisons_shuffle_no_vectors(spark):
    x = np.random.default_rng(6).normal(size=(3000, 8))
    x /= np.linalg.norm(x, axis=1)[:, None]
    equal = spark.createDataFrame([(n, 1, bytearray(v.tobytes())) for n, v in enumerate(x)], "first long, copies long, unit binary")
    links = embedding_dedup.linked_blocks(equal, 3000, 0.95, 0.32)
    assert "Exchange" not in links._jdf.queryExecution().executedPlan().toString()
    assert links.agg({"links": "sum"}).first()[0] == (x @ x.T >= 0.95).sum() - 3000
