"""Exact nearest-neighbour joins and features on planar coordinates.

Neighbours are ordered by squared distance and then by lowest id; within one table a row is its own first neighbour.
Rows without two finite coordinates are excluded from the search, both as queries and as candidates.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.conditions import all_finite, quoted
from plumbline.functions.proximity import Neighbours
from plumbline.operators.checks import InsufficientRowsError, require_columns
from plumbline.operators.tiling import POINT_COLUMNS, build_tiles, search_without_halos
from plumbline.runtime import materialize_with_totals

NEIGHBOURS = 15
COORDINATES = ("lat", "lon")

_HAS_COORDINATES = all_finite("_x", "_y")
_MISSING_COORDINATES = f"({_HAS_COORDINATES}) IS NOT TRUE"


def mean_column_name(feature: str, k: int = NEIGHBOURS) -> str:
    """Return the column name for a feature's mean over k neighbours."""
    return f"{feature}_closest{k}"


def as_points(
    df: DataFrame,
    id_col: str,
    passthrough_cols: Sequence[str] = (),
    coordinates: Sequence[str] = COORDINATES,
    asks: bool = True,
    offers: bool = True,
) -> DataFrame:
    """Select ``passthrough_cols`` and the point columns that `build_tiles` expects."""
    require_columns(df, [id_col, *coordinates, *passthrough_cols])
    # Adding zero normalizes -0.0 to 0.0, so each location has a single representation.
    x, y = (f"double({quoted(name)}) + 0D" for name in coordinates)
    point_exprs = [
        f"{x} AS _x",
        f"{y} AS _y",
        f"{quoted(id_col)} AS _id",
        f"{asks} AS _asks",
        f"{offers} AS _offers",
    ]
    return df.selectExpr(*map(quoted, passthrough_cols), *point_exprs)


def value_matrix(tile: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric columns to a matrix of doubles, with NaN for null. Runs on executors."""
    return np.column_stack(
        [tile[name].cast(pa.float64(), safe=False).to_numpy() for name in columns]
    )


def _concat_neighbours(blocks: Iterator[Neighbours], k: int) -> Neighbours:
    empty = Neighbours(
        np.empty(0, dtype=int), np.empty((0, k), dtype=int), np.empty((0, k))
    )
    return Neighbours(*map(np.concatenate, zip(empty, *blocks)))


def nearest_neighbours(
    df: DataFrame,
    id_col: str,
    k: int = NEIGHBOURS,
    coordinates: Sequence[str] = COORDINATES,
    exact: bool = True,
) -> DataFrame:
    """Return k rows per valid point, with ``neighbour_rank`` (1 to k), ``neighbour_<id_col>`` and ``distance``.

    With ``exact=False``, tiles skip the halo exchange. That saves most stages, but a few percent of the pairs are
    then not among the true nearest, though rarely twice as far. The reported distances are still exact.
    """
    points = as_points(df, id_col, (), coordinates).filter(_HAS_COORDINATES)
    points, (n,) = (
        materialize_with_totals(points, F.lit(1))
        if exact
        else (points, [points.count()])
    )
    if n < k:
        raise InsufficientRowsError("rows with coordinates", n, k)
    output_cols = [id_col, "neighbour_rank", f"neighbour_{id_col}", "distance"]

    def build_pairs(tile: pa.Table, blocks: Iterator[Neighbours]) -> pa.Table:
        query_idx, neighbour_idx, sq_distances = _concat_neighbours(blocks, k)
        ranks = np.tile(np.arange(1, k + 1, dtype=np.int32), len(query_idx))
        ids = tile["_id"]
        return pa.table(
            [
                ids.take(query_idx.repeat(k)),
                ranks,
                ids.take(neighbour_idx.ravel()),
                np.sqrt(sq_distances.ravel()),
            ],
            output_cols,
        )

    id_type = df.schema[id_col].dataType.simpleString()
    schema = ", ".join(
        f"{quoted(name)} {data_type}"
        for name, data_type in zip(output_cols, [id_type, "int", id_type, "double"])
    )
    if exact:
        return build_tiles(points, n, n, k).apply(build_pairs, schema)
    return search_without_halos(points, n, k, build_pairs, schema)


def with_neighbour_means(
    df: DataFrame,
    features: Sequence[str],
    id_col: str,
    k_values: Sequence[int] = (NEIGHBOURS,),
    coordinates: Sequence[str] = COORDINATES,
) -> DataFrame:
    """Add ``<feature>_closest<k>``, the mean over the row's k nearest rows, for each feature and k in ``k_values``.

    All means share one search. A mean is null if any of its values is null, if the row has no valid coordinates, or
    if fewer than k rows do. Raises `InsufficientRowsError` if there are too few rows even for the smallest k.

    Only the coordinates and these features go through the search. All other columns are materialized once and
    shuffled once, for the join with the means.
    """
    require_columns(df, features)
    with_row_ids = as_points(df, id_col, df.columns, coordinates).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    points, (n,) = materialize_with_totals(with_row_ids, F.expr(_HAS_COORDINATES))
    if n < min(k_values):
        raise InsufficientRowsError("rows with coordinates", n, min(k_values))
    mean_specs = [
        (mean_column_name(feature, k), feature_idx, k)
        for k in k_values
        for feature_idx, feature in enumerate(features)
    ]

    def compute_means(tile: pa.Table, blocks: Iterator[Neighbours]) -> pa.Table:
        query_idx, neighbour_idx, _ = _concat_neighbours(blocks, min(max(k_values), n))
        values = value_matrix(tile, features)
        result = tile.select(["_row"]).take(query_idx)
        for name, feature_idx, k in mean_specs:
            mean = (
                values[:, feature_idx][neighbour_idx[:, :k]].mean(axis=1)
                if k <= n
                else np.full(len(query_idx), np.nan)
            )
            result = result.append_column(name, pa.array(mean, mask=np.isnan(mean)))
        return result

    mean_cols = [quoted(name) for name, _, _ in mean_specs]
    search_points = points.filter(_HAS_COORDINATES).select(
        "_row", *map(quoted, features), *POINT_COLUMNS
    )
    tiles = build_tiles(search_points, n, n, max(k_values))
    means = tiles.apply(
        compute_means,
        ", ".join(["_row bigint", *(f"{name} double" for name in mean_cols)]),
    )
    return points.join(means.hint("merge"), "_row", "left").select(
        *map(quoted, df.columns), *mean_cols
    )


def summarize_nearest(
    queries: DataFrame,
    query_id: str,
    targets: DataFrame,
    target_id: str,
    value_col: str,
    k: int = NEIGHBOURS,
    coordinates: Sequence[str] = COORDINATES,
) -> DataFrame:
    """Summarize each query's k nearest rows in ``targets``, or all of them if there are fewer than k.

    Returns one row per query, with ``n_nearest``, ``nearest_id``, ``mean_value`` and ``max_distance``.
    """
    query_points = as_points(queries, query_id, (), coordinates, offers=False)
    target_points = as_points(
        targets, target_id, [value_col], coordinates, asks=False
    ).filter(_HAS_COORDINATES)
    points, (n, n_targets) = materialize_with_totals(
        target_points.unionByName(query_points, allowMissingColumns=True),
        F.expr(_HAS_COORDINATES),
        F.col("_offers"),
    )
    k = min(k, n_targets)
    unmatched = points.filter(_MISSING_COORDINATES if k else "true").selectExpr(
        f"_id AS {quoted(query_id)}",
        "0 AS n_nearest",
        "if(false, _id, NULL) AS nearest_id",
        "double(NULL) AS mean_value",
        "double(NULL) AS max_distance",
    )
    if not k:
        return unmatched
    output_cols = unmatched.columns

    def summarize_tile(tile: pa.Table, blocks: Iterator[Neighbours]) -> pa.Table:
        query_idx, neighbour_idx, sq_distances = _concat_neighbours(blocks, k)
        ids = tile["_id"]
        means = value_matrix(tile, [value_col])[neighbour_idx, 0].mean(axis=1)
        neighbour_counts = np.full(len(query_idx), k, dtype=np.int32)
        return pa.table(
            [
                ids.take(query_idx),
                neighbour_counts,
                ids.take(neighbour_idx[:, 0]),
                means,
                np.sqrt(sq_distances[:, -1]),
            ],
            output_cols,
        )

    tiles = build_tiles(points.filter(_HAS_COORDINATES), n, n_targets, k)
    return tiles.apply(
        summarize_tile, unmatched.schema, own_row_first=False
    ).unionByName(unmatched)
