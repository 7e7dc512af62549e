"""Validate pruned spatial searches against brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pytest import approx

from tests.rows import collect_sorted
from zonalis.functions.globe import unit_vector
from zonalis.operators import proximity
from zonalis.scale.components import connected_components


def generate_stations(seed: int, prefix: str) -> pd.DataFrame:
    """Generate polar, antimeridian, dense and co-located station clusters, plus a sparse global sample."""
    rng = np.random.default_rng(seed)
    clusters = [
        (89.7, 0, 0.3, 180),
        (0, 180, 0.8, 0.8),
        (48, 11, 0.002, 0.002),
        (48.2, 11, 0, 0),
        (0, 0, 80, 180),
    ]
    lat = np.concatenate([y + rng.uniform(-dy, dy, 40) for y, _, dy, _ in clusters])
    lon = np.concatenate([x + rng.uniform(-dx, dx, 40) for _, x, _, dx in clusters])
    site_codes = [f"{prefix}{n:03d}" for n in rng.permutation(len(lat))]
    return pd.DataFrame(
        {"site": site_codes, "lat": lat, "lon": (lon + 180) % 360 - 180}
    ).sort_values("site")


def haversine_distances(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    (lat1, lon1), (lat2, lon2) = (
        np.radians(stations[["lat", "lon"]].to_numpy()).T for stations in (a, b)
    )
    lat1, lon1 = lat1[:, None], lon1[:, None]
    h = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(h))


def to_unit_vectors(spark, stations: pd.DataFrame):
    vectors_df = spark.createDataFrame(stations).withColumn(
        "spot", unit_vector("lat", "lon")
    )
    return vectors_df.selectExpr("'G' AS gas", "site", "spot")


def test_nearest_matches_brute_force(spark):
    queries = generate_stations(1, "q")
    targets = generate_stations(2, "t")
    result = proximity.nearest(
        to_unit_vectors(spark, queries),
        to_unit_vectors(spark, targets),
        "gas",
        leaf_spots=16,
    )
    distances = haversine_distances(queries, targets)
    assert collect_sorted(result, "site", "nearest_site", "km") == [
        (site, targets.site.iloc[row.argmin()], approx(row.min(), abs=1e-8))
        for site, row in zip(queries.site, distances)
    ]


def test_nearest_breaks_ties_by_lowest_site_code(spark):
    query = pd.DataFrame({"site": ["q"], "lat": [90.0], "lon": [0.0]})
    equidistant_targets = pd.DataFrame(
        {"site": list("dbaec"), "lat": 70.0, "lon": [0.0, 33.0, 101.0, 180.0, -77.0]}
    )
    result = proximity.nearest(
        to_unit_vectors(spark, query),
        to_unit_vectors(spark, equidistant_targets),
        "gas",
        leaf_spots=2,
    )
    assert collect_sorted(result, "nearest_site") == [("a",)]


def test_distance_clustering_is_transitive_across_pole_and_antimeridian(spark):
    stations = generate_stations(3, "s")
    reachable = haversine_distances(stations, stations) <= 25
    for _ in range(8):
        reachable = reachable @ reachable
    result = proximity.cluster_by_distance(
        to_unit_vectors(spark, stations).drop("gas"), 25
    )
    assert collect_sorted(result) == list(
        zip(stations.site, stations.site.iloc[reachable.argmax(axis=1)])
    )


def test_long_randomly_ordered_chain_forms_one_connected_component(spark):
    chain = np.random.default_rng(4).permutation(300).tolist()
    edges = [*zip(chain, chain[1:]), (501, 500), (500, 501), (600, 600)]
    result = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_sorted(result) == [
        *((node, 0) for node in range(1, 300)),
        (501, 500),
    ]
