"""Point-in-polygon and nearest-polygon joins against brute force."""

from __future__ import annotations

import json
import math
import random

import pyarrow as pa
import pytest

import brute_geo as B
from epicentre import jobs
from epicentre.functions.distances import nearest_of
from epicentre.operators.geocode import build_index, geocode_detail


def rect(w, s, e, n):
    return [[w, s], [e, s], [e, n], [w, n], [w, s]]


def polygon(*rings):
    return ("Polygon", json.dumps(list(rings)))


# Hand-made layers: a country with a hole, two countries sharing a border,
# one in two parts with no regions, and regions that spill into a neighbour.
COUNTRIES = [
    (1, "Alpha", *polygon(rect(0, 0, 10, 10), rect(4, 4, 6, 6))),
    (2, "Beta", *polygon(rect(10, 0, 20, 10))),
    (3, "Gamma", "MultiPolygon", json.dumps([[rect(170, -5, 175, 5)], [rect(160, -5, 165, 5)]])),
    (4, "Delta", *polygon(rect(-5, -40, 5, -30))),
]
REGIONS = [
    (11, "Alpha", "A-South", *polygon(rect(0, 0, 10, 3))),
    (12, "Alpha", "A-North", *polygon(rect(0, 7, 10, 10))),
    (13, "Alpha", "A-Spill", *polygon(rect(12, 8, 13, 9))),
    (14, "Beta", "B-Main", *polygon(rect(11, 0, 20, 6))),
    (15, "Delta", "D-West", *polygon(rect(-5, -40, 0, -30))),
    (16, "Delta", "D-East", *polygon(rect(0, -40, 5, -30))),
]
EXPECTED = [
    ((2, 1), "Alpha", "A-South"),
    ((10, 1), "Alpha", "A-South"),
    ((5, 4.5), "Alpha", "A-South"),
    ((10.2, 1), "Beta", "B-Main"),
    ((25, 5), "Beta", "B-Main"),
    ((162, 0), "Gamma", None),
    ((-179, 0), "Delta", "D-West"),
    ((0, -42), "Delta", "D-East"),
    ((12.5, 8.5), "Beta", "A-Spill"),
]


def layers(spark, countries, regions):
    admin0 = spark.createDataFrame(
        countries, "shape_id bigint, admin string, geometry_type string, coordinates string")
    admin1 = spark.createDataFrame(
        regions, "shape_id bigint, admin string, name string, geometry_type string, coordinates string")
    return admin0, admin1


def test_edge_cases(spark):
    admin0, admin1 = layers(spark, COUNTRIES, REGIONS)
    pts = spark.createDataFrame([(f"p{i}", float(x), float(y)) for i, ((x, y), _, _) in enumerate(EXPECTED)],
                                "event_id string, longitude double, latitude double")
    got = {r.event_id: r for r in geocode_detail(pts, build_index(admin0, admin1)).collect()}
    assert len(got) == len(EXPECTED)
    for i, (_, country, region) in enumerate(EXPECTED):
        row = got[f"p{i}"]
        assert (row.country, row.region) == (country, region), (EXPECTED[i], row)
    assert got["p2"].country_source == "nearest" and got["p2"].region_source == "nearest"
    assert got["p5"].region_source == "none"
    assert got["p8"].region_exact_country == "Alpha"


def random_polygon(rng, cx, cy, radius, n):
    """A star-shaped, generally concave ring around (cx, cy)."""
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    ring = [[round(cx + rng.uniform(0.3, 1.0) * radius * math.cos(a), 3),
             round(cy + rng.uniform(0.3, 1.0) * radius * math.sin(a), 3)] for a in angles]
    return ring + [ring[0]]


def test_random_concave_polygons_match_brute_force(spark):
    rng = random.Random(7)
    countries, regions = [], []
    for i in range(12):
        cx, cy = rng.uniform(-150, 150), rng.uniform(-60, 60)
        ring = random_polygon(rng, cx, cy, rng.uniform(2, 12), rng.randint(5, 40))
        countries.append((i, f"C{i:02d}", "Polygon", json.dumps([ring])))
        for j in range(rng.randint(0, 3)):
            sub = random_polygon(rng, cx + rng.uniform(-3, 3), cy + rng.uniform(-3, 3),
                                 rng.uniform(1, 6), rng.randint(4, 20))
            name = rng.choice([f"R{i}-{j}", "nan", None, "Shared"])
            regions.append((100 * i + j, f"C{i:02d}", name, "Polygon", json.dumps([sub])))
    points = []
    for k in range(400):
        if k % 5 == 0 and countries:
            ring = json.loads(rng.choice(countries)[3])[0]
            x, y = rng.choice(ring)            # a vertex: on the boundary
        else:
            x, y = rng.uniform(-180, 180), rng.uniform(-80, 80)
        points.append((f"q{k}", float(x), float(y)))
    admin0, admin1 = layers(spark, countries, regions)
    pts = spark.createDataFrame(points, "event_id string, longitude double, latitude double")
    got = {r.event_id: r for r in geocode_detail(pts, build_index(admin0, admin1)).collect()}
    ref = B.geocode(points, [(n, B.parse(t, c)) for _, n, t, c in countries],
                    [(a, n, B.parse(t, c)) for _, a, n, t, c in regions])
    for pid, (country, region, csrc, rsrc, cd, rd) in ref.items():
        row = got[pid]
        assert (row.country, row.region, row.country_source, row.region_source) == (
            country, region, csrc, rsrc), (pid, ref[pid], row)
        if cd is not None:
            assert math.isclose(row.country_nearest_m, cd, rel_tol=1e-9, abs_tol=1e-6)
        if rd is not None and row.region_nearest_m is not None:
            assert math.isclose(row.region_nearest_m, rd, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landed_events_match_brute_force(spark, request, folder):
    import duckdb
    tables = request.getfixturevalue(folder)
    con = duckdb.connect()
    pts = con.execute(f"select event_id, longitude, latitude from '{tables}/quake_landed.parquet'").fetchall()
    countries = [(a, B.parse(t, c)) for a, t, c in con.execute(
        f"select admin, geometry_type, coordinates from '{tables}/admin0_shapes.parquet'").fetchall()]
    regions = [(a, n, B.parse(t, c)) for a, n, t, c in con.execute(
        f"select admin, name, geometry_type, coordinates from '{tables}/admin1_shapes.parquet'").fetchall()]
    ref = B.geocode(pts, countries, regions)
    got = {r.event_id: r for r in jobs.reverse_geocode(spark, tables).collect()}
    assert len(got) == len(pts)
    for pid, (country, region, csrc, rsrc, _, _) in ref.items():
        row = got[pid]
        assert (row.country, row.region, row.country_source, row.region_source) == (
            country, region, csrc, rsrc), (pid, ref[pid], row)


def test_spatial_joins_plan_no_cartesian_product(spark, sf001):
    plan = jobs.reverse_geocode(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


def test_candidate_edges_are_not_shuffled(spark, sf001):
    events, held = jobs.landed_rows(spark, sf001).select("event_id", "longitude", "latitude"), []
    geocode_detail(events, jobs.geo_index(spark, sf001), held=held)
    finest = [frame for frame in held if "cands" in frame.columns][-1]
    plan = finest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(cands") < plan.index("Exchange")


def test_nearest_edges_of_a_batch():
    def distance(x, y, e):
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        t = ((x - e["x1"]) * dx + (y - e["y1"]) * dy) / (dx * dx + dy * dy or 1.0)
        near = (e["x2"], e["y2"]) if t >= 1 else (e["x1"] + max(t, 0) * dx, e["y1"] + max(t, 0) * dy)
        return math.sqrt((x - near[0]) ** 2 + (y - near[1]) ** 2)

    # Whole numbers, so that many edges are equally near and some are mere points.
    rng = random.Random(5)
    edges = [None, [], *([{"name": rng.choice(["b", "a", "é", None]), **{c: float(rng.randrange(4)) for c in ("x1", "y1", "x2", "y2")}}
                          for _ in range(rng.randrange(9))] for _ in range(500))]
    xs, ys = ([float(rng.randrange(-2, 7)) for _ in edges] for _ in "xy")
    kind = pa.list_(pa.struct([("name", pa.string()), *((c, pa.float64()) for c in ("x1", "y1", "x2", "y2"))]))
    expected = [min(((distance(x, y, e), e["name"] is None, e["name"] or "") for e in some or []), default=None)
                for some, x, y in zip(edges, xs, ys)]
    got = nearest_of(pa.array(edges, kind), pa.array(xs), pa.array(ys)).to_pylist()
    assert [r and (r["d"], r["null_name"], r["name"] or "") for r in got] == expected


def test_region_fallback_distances(spark, sf001):
    detail = jobs.geocoded_landed(spark, sf001).where("region_source = 'nearest'").collect()
    got = {r.country: r for r in jobs.region_fallback_distances(spark, sf001).collect()}
    assert sum(r.events for r in got.values()) == len(detail)
    for country in {d.country for d in detail}:
        ds = [d.region_nearest_m for d in detail if d.country == country]
        assert math.isclose(got[country].max_m, max(ds)) and math.isclose(got[country].min_m, min(ds))
