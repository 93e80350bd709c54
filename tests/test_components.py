"""Connected components against a union-find over random graphs."""

import random

from epicentre.operators.components import connected_components


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    pairs += [(n, n + 1) for n in range(1000, 1060)] + [(2000, n) for n in range(2001, 2090)]
    pairs = [p for p in pairs if p[0] != p[1]]
    links = spark.createDataFrame(pairs + [(5, 5), (None, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == union_find(pairs)


def test_components_of_text_nodes_and_of_no_links(spark):
    links = spark.createDataFrame([("b", "c"), ("c", "a"), ("é", "z")], "a string, b string")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {"a": "a", "b": "a", "c": "a", "z": "z", "é": "z"}
    assert connected_components(links.limit(0)).count() == 0
