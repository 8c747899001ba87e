import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plumbline.functions.proximity import Boxes
from plumbline.operators import tiling
from plumbline.operators.joins import BROADCAST_CONFIG_KEY
from plumbline.operators.neighbours import (
    as_points,
    nearest_neighbours,
    summarize_nearest,
    with_neighbour_means,
)
from tests.support import brute
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    to_records,
    collect_rows,
)

NUM_POINTS = 1500
POINT_DISTRIBUTIONS = [
    "uniform",
    "one spot",
    "hot spot",
    "dense city",
    "lattice",
    "meridian",
    "parallel",
    "far outliers",
]


def scatter(shape: str, size: int = NUM_POINTS) -> list[dict]:
    rng = np.random.default_rng(len(shape))
    in_cluster = np.arange(size) % 3 == 0
    lat, lon = {
        "uniform": lambda: rng.random((2, size)),
        "one spot": lambda: np.zeros((2, size)) * rng.choice([-1, 1], size),
        "hot spot": lambda: np.where(in_cluster, 0.5, rng.random((2, size))),
        "dense city": lambda: np.where(
            in_cluster, rng.normal(0.5, 1e-7, (2, size)), rng.random((2, size))
        ),
        "lattice": lambda: rng.integers(0, 25, (2, size)) / 32,
        "meridian": lambda: (rng.random(size), np.zeros(size)),
        "parallel": lambda: (np.zeros(size), rng.integers(0, 400, size) / 512),
        "far outliers": lambda: rng.normal(size=(2, size))
        * 10.0 ** rng.integers(-9, 90, size),
    }[shape]()
    return to_records(
        "row_id lat lon",
        zip(rng.permutation(size).tolist(), lat.tolist(), lon.tolist()),
    )


def create_dataframe(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture
def small_tiles(monkeypatch, settings):
    """Lower the tiling and batch limits so small inputs exercise the large-input code paths."""
    monkeypatch.setattr(tiling, "TILE_ROWS", 40)
    monkeypatch.setattr(tiling, "BOXES_PER_PAGE", 3)
    monkeypatch.setattr(tiling, "PROBES_PER_GROUP", 30)
    monkeypatch.setattr(tiling, "BLOCK_DISTANCES", 100)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "70")


def assert_exact_neighbours(spark, shape):
    points = brute.filter_geolocated_rows(scatter(shape))
    expected = [
        (point["row_id"], rank, points[neighbour_index]["row_id"], distance)
        for point, neighbours in zip(
            points, brute.find_nearest_neighbours(points, points, 15)
        )
        for rank, (neighbour_index, distance) in enumerate(zip(*neighbours), 1)
    ]
    key = "row_id neighbour_rank"
    result_df = nearest_neighbours(create_dataframe(spark, points), "row_id")
    assert_rows_equal(
        result_df,
        to_records(f"{key} neighbour_row_id distance", expected),
        key,
        rel=0,
        absolute=0,
    )


@pytest.mark.parametrize("shape", POINT_DISTRIBUTIONS)
def test_neighbours_match_brute_force(spark, small_tiles, shape):
    assert_exact_neighbours(spark, shape)


@pytest.mark.parametrize("shape", POINT_DISTRIBUTIONS)
def test_bounding_box_broadcast_respects_size_limit(
    spark, small_tiles, settings, monkeypatch, shape
):
    settings(BROADCAST_CONFIG_KEY, 1_000)
    monkeypatch.setattr(tiling, "task_count", lambda *_, **__: 4)
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def record_broadcast(arrays):
        broadcast_sizes.append(sum(array.nbytes for array in arrays))
        return original_broadcast(arrays)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    assert_exact_neighbours(spark, shape)
    assert 0 < sum(broadcast_sizes) <= 1_000


@pytest.mark.parametrize("shape", POINT_DISTRIBUTIONS)
def test_approximate_search_meets_error_bounds_with_one_shuffle(spark, shape):
    size = 8 * tiling.MIN_ISOLATED_TILE_ROWS
    points = sorted(scatter(shape, size), key=lambda point: point["row_id"])
    result_df = nearest_neighbours(
        create_dataframe(spark, points), "row_id", exact=False
    )
    assert get_physical_plan(result_df).count("Exchange") == 1
    pairs = result_df.toArrow().sort_by(
        [("row_id", "ascending"), ("neighbour_rank", "ascending")]
    )
    neighbour_ids, distances = (
        pairs[name].to_numpy().reshape(size, 15)
        for name in ("neighbour_row_id", "distance")
    )
    coords = brute.column(points, "lat") + 1j * brute.column(points, "lon")
    assert (neighbour_ids[:, 0] == np.arange(size)).all() and np.diff(
        np.sort(neighbour_ids)
    ).all()
    assert np.allclose(
        distances, abs(coords[neighbour_ids] - coords[:, None]), rtol=1e-9, atol=0
    )
    exact_radii = np.array(
        [[np.partition(abs(coords - coord), 14)[14]] for coord in coords[:2000]]
    ) * (1 + 1e-12)
    assert (
        np.mean(distances[:2000] <= exact_radii) >= 0.9
        and np.mean(distances[:2000] <= 2 * exact_radii) >= 0.99
    )


@pytest.mark.parametrize("shape", ["one spot", "hot spot", "dense city"])
def test_dense_clusters_are_split_across_tiles(spark, monkeypatch, shape):
    monkeypatch.setattr(tiling, "TILE_ROWS", 500)
    size = 30_000
    tiles = tiling.build_tiles(
        as_points(create_dataframe(spark, scatter(shape, size)), "row_id"),
        size,
        size,
        15,
    )
    assert tiles.rows.groupBy("_tile").count().agg(F.max("count")).first()[0] < 2_500
    assert tiles.rows.count() < 2 * size


@pytest.mark.parametrize("broadcast_bytes", [1_000_000, 1_000])
@pytest.mark.parametrize(
    ("n_targets", "offset"), [(400, 0.0), (400, 50.0), (20, 0.0), (4, 0.0)]
)
def test_summarize_nearest_handles_few_or_distant_targets(
    spark, small_tiles, settings, n_targets, offset, broadcast_bytes
):
    settings(BROADCAST_CONFIG_KEY, broadcast_bytes)
    queries = scatter("hot spot")
    lattice = brute.filter_geolocated_rows(scatter("lattice", n_targets))
    targets = [
        row | {"lat": row["lat"] + offset, "price": row["lon"]} for row in lattice
    ]
    k = min(15, n_targets)
    prices = brute.column(targets, "price")
    expected = [
        (
            query["row_id"],
            k,
            targets[indices[0]]["row_id"],
            prices[indices].mean(),
            distances[-1],
        )
        for query, (indices, distances) in zip(
            queries, brute.find_nearest_neighbours(queries, targets, k, own_first=False)
        )
    ]
    result_df = summarize_nearest(
        create_dataframe(spark, queries),
        "row_id",
        create_dataframe(spark, targets),
        "row_id",
        "price",
    )
    assert_rows_equal(
        result_df,
        to_records("row_id n_nearest nearest_id mean_value max_distance", expected),
        "row_id",
    )


def test_summarize_nearest_returns_nulls_without_targets(spark):
    queries_df = create_dataframe(spark, scatter("uniform", 3))
    result_df = summarize_nearest(
        queries_df, "row_id", queries_df.limit(0), "row_id", "lat"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (row_id, 0, None, None, None) for row_id in range(3)
    ]


def test_neighbour_means_for_collinear_points(spark):
    rows = [(i, float(i), 0.0, i, None if i == 15 else 1) for i in range(16)] + [
        (16, None, 0.0, 99, 1)
    ]
    houses_df = create_dataframe(spark, to_records("row_id lat lon grade view", rows))
    means = collect_rows(
        with_neighbour_means(houses_df, ["grade", "view"], "row_id").orderBy("row_id")
    )
    assert [row["grade_closest15"] for row in means] == [7.0] * 8 + [8.0] * 8 + [None]
    assert [row["view_closest15"] for row in means] == [1.0] * 8 + [None] * 9


def test_preserves_other_columns_in_non_utc_time_zone(spark, settings):
    settings("spark.sql.session.timeZone", "Asia/Tokyo")
    houses_df = create_dataframe(spark, scatter("uniform", 300)).selectExpr(
        "*", "timestamp(row_id) AS at", "array('a') AS tags"
    )
    assert_rows_equal(
        with_neighbour_means(houses_df, ["lat"], "row_id").drop("lat_closest15"),
        houses_df,
        "row_id",
        rel=0,
    )


def test_probing_long_tile_boundary_does_not_retain_neighbour_lists():
    size, k = 4000, 400
    all_true = np.ones(size, dtype=bool)
    line = {
        "_x": np.arange(size, dtype=float),
        "_y": np.zeros(size),
        "_id": np.arange(size),
    }
    points = pa.table(line | {"_asks": all_true, "_offers": all_true})
    low = np.array([[[0.0, 0.0]], [[0.0, 1.0]]])
    high = np.array([[[size, size]], [[0.0, 1.0]]])
    tiles = tiling._TileBoxes(np.arange(2), np.full(2, size), Boxes(low, high))
    tracemalloc.start()
    try:
        probes = pa.Table.from_batches(
            list(tiling._generate_tile_probes(points, 0, tiles, k))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert probes.sort_by("_x")["_reach"].to_pylist() == [
        np.sort((line["_x"] - x) ** 2)[k - 1] for x in line["_x"]
    ]
    assert peak_bytes < 4 * size * k
