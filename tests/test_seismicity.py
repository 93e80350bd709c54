"""The smoothed map against sums over the whole grid."""

from __future__ import annotations

import numpy as np

from epicentre import jobs
from epicentre.plans.seismicity import smoothed_map


def weights_around(x, y):
    """The weight of every cell of the grid for a cell, 0 out of reach; rows first."""
    lat = np.radians((np.arange(-900, 900) + 0.5) / 10)[:, None]
    lon = np.radians((np.arange(-1800, 1800) - x) / 10)[None, :]
    own = np.radians((y + 0.5) / 10)
    half = np.sin((lat - own) / 2) ** 2 + np.cos(lat) * np.cos(own) * np.sin(lon / 2) ** 2
    km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(half, 1)))
    return np.where(km <= 150, np.exp(-(km / 50) ** 2), 0.0)


def test_map_matches_sums_over_the_grid(spark):
    # Made-up places: two in one cell, neighbours, the date line from both sides, both poles.
    places = [(12.34, 45.67), (12.39, 45.61), (12.41, 45.61), (180.0, 0.05), (-180.0, 0.0), (179.99, -0.01),
              (77.0, 90.0), (-120.0, 89.2), (3.0, -90.0), (0.0, 71.5)]
    counts = np.zeros((1800, 3600))
    for lon, lat in places:
        counts[min(int(np.floor(10 * lat)), 899) + 900, (int(np.floor(10 * lon)) + 1800) % 3600] += 1
    expected = np.zeros_like(counts)
    for row, column in np.argwhere(counts):
        expected += counts[row, column] * weights_around(column - 1800, row - 900)
    for row in np.unique(np.argwhere(expected)[:, 0]):
        expected[row] /= weights_around(0, row - 900).sum()

    frame = smoothed_map(spark, spark.createDataFrame(places, "longitude double, latitude double"))
    got = frame.toPandas()
    assert frame.dtypes == [("cell_x", "int"), ("cell_y", "int"), ("events", "bigint"), ("smoothed_events", "double")]
    at = (got["cell_y"].to_numpy() + 900, got["cell_x"].to_numpy() + 1800)
    assert len(got) == np.count_nonzero(expected) and not got.duplicated(["cell_x", "cell_y"]).any()
    np.testing.assert_allclose(got["smoothed_events"], expected[at], rtol=1e-9)
    np.testing.assert_array_equal(got["events"], counts[at])
    assert got["events"].sum() == len(places)


def test_map_counts_strong_mainshocks(spark, sf001):
    mains = jobs.decluster_catalogue(spark, sf001).where("role = 'mainshock'").select("event_id")
    strong = jobs.landed_rows(spark, sf001).where("magnitude >= 3").join(mains, "event_id").count()
    found = jobs.smoothed_seismicity_map(spark, sf001, least_magnitude=3.0)
    assert found.groupBy().sum("events").first()[0] == strong > 0
