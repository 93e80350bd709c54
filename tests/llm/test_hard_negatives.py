"""Hard negatives against a search that scores every pair."""

import math

import numpy as np
import pytest

from epicentre.llm.hard_negatives import hard_negatives


def plain(rows, every=100, scale=256):
    """All pairs, in whole numbers; rows are (id, vector, label)."""
    own = [(i, [math.floor(scale * float(x)) for x in v], label) for i, v, label in rows
           if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, v, label in own:
        if i % every:
            continue
        near = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in own
                      if j != i and len(w) == len(v))
        for s, j, other in [x for x in near if x[2] == label][:5]:
            fits = [(t, k) for t, k, o in near if o != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
            found |= {(i, j, n + 1, k, -s, -t) for n, (t, k) in enumerate(fits)}
    return found


def got(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("spread", ["even", "few directions", "equal"])
def test_matches_all_pairs(spark, spread):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16)) * rng.lognormal(0, 1, (600, 1))
    if spread == "few directions":
        x[:, 3:] *= 0.01
    if spread == "equal":
        x[200:] = np.abs(x[0])
    rows = [(n, v.tolist(), int(n * n % 3)) for n, v in enumerate(x)]
    frame = spark.createDataFrame([(*r, "x") for r in rows],
                                  "vec_id long, embedding array<double>, label int, rank string")
    want = plain(rows, 10)
    assert want and got(hard_negatives(frame, anchors_every=10)) == want
    assert got(hard_negatives(frame, anchors_every=10, anchors_at_once=17)) == want


def test_odd_rows(spark):
    # Made-up rows: missing parts, values that are no numbers, other widths, huge and negative values.
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.4], 1), (2, [0.9, 0.5], 2), (3, [0.9, 0.5], None), (4, None, 2),
            (5, [None, 1.0], 2), (6, [nan, 1.0], 2), (7, [1.0, inf], 2), (None, [0.9, 0.5], 2), (8, [], 1),
            (9, [0.9, 0.5, 1.0], 2), (100, [-1.0, 0.0], 1), (200, [0.0, 0.0], 2), (11, [3e4, 3e4], 2), (12, [3e4, 2e4], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert got(hard_negatives(frame)) == plain(rows)
    assert hard_negatives(frame.limit(0)).count() == 0
    assert hard_negatives(spark.createDataFrame([(0, [1e300], 1)], frame.schema)).count() == 0
