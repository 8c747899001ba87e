"""Partition 2D points into tiles that each contain all the rows needed for a local k-nearest-neighbour search.

1. Points are bucketed by x into vertical slabs and sorted by y within each slab. A tile is a contiguous range of that
   order with a bounded row count, so dense regions and heavily duplicated coordinates simply span more tiles.
2. Each query point gets an upper bound on its k-th neighbour distance from its home tile. A probe (a cross-tile lookup)
   is emitted for every other tile whose bounding box is within that radius.
3. Each tile returns at most k points per probe. These are replicated to the query's home tile as its halo.

Tile bounding boxes are broadcast only if they fit within the broadcast limit. Otherwise one box is broadcast per strip
(the part of a slab within one partition), and a join routes each probe to the strip's tiles within its radius.

Searching a tile plus its halo is then exact, with no radius limit. The input may have extra columns, but requires:
``_x`` and ``_y``, finite doubles; ``_id``, the tie-breaker; ``_asks``, true for query rows; and ``_offers``, true for
candidate neighbours.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.functions.design import complex_literal
from plumbline.functions.proximity import (
    BLOCK_DISTANCES,
    Boxes,
    Neighbours,
    select_knn_candidates,
    bisect_points,
    find_k_nearest,
    self_first,
)
from plumbline.operators.joins import (
    adaptive_join,
    broadcast_limit,
    materialize_with_size,
)
from plumbline.operators.ordering import ROW_BITS, with_count_below
from plumbline.runtime import (
    arrow_schema,
    materialize,
    materialize_with_totals,
    task_count,
)

POINT_COLUMNS = ("_x", "_y", "_id", "_asks", "_offers")
TILE_ROWS = 1 << 16
TILES_PER_TASK = 8
# Minimum size of a tile without a halo, so that only a small fraction of its points lie near the boundary.
MIN_ISOLATED_TILE_ROWS = 1 << 13
BBOX_BYTES = 48
BBOX_COLUMNS = ("west", "south", "east", "north")
# Strip IDs use the same layout as tile IDs, with this bit set to distinguish them.
STRIP_FLAG = 1 << (ROW_BITS - 1)
# Bounding boxes are indexed in pages of this many consecutive tiles, which are adjacent along a slab.
BOXES_PER_PAGE = 1 << 10
# Up to this many tiles, boundaries are short even with a single slab, and computing slabs would cost an extra pass.
MAX_TILES_IN_ONE_SLAB = 8
SAMPLED_POINTS_PER_SLAB = 256
PROBES_PER_GROUP = 1 << 18


@dataclass(frozen=True)
class Tiles:
    """Points assigned to a ``_tile``. Halo rows have ``_asks`` false. ``k`` is capped at the number of candidates."""

    rows: DataFrame
    k: int
    tasks: int

    def apply(
        self,
        func: Callable[[pa.Table, Iterator[Neighbours]], pa.Table],
        schema: StructType | str,
        own_row_first: bool = True,
    ) -> DataFrame:
        """Call ``func(tile, blocks)`` on each tile. The blocks hold each query's neighbours as tile row indices."""
        k, output_schema = self.k, arrow_schema(schema)

        def search_tile(tile: pa.Table) -> pa.Table:
            query_idx = np.flatnonzero(tile["_asks"].to_numpy())
            candidate_idx = _candidate_indices(tile, k)
            coords = _to_coordinates(tile)
            blocks = (
                Neighbours(
                    query_idx[block.rows], candidate_idx[block.found], block.squared
                )
                for block in find_k_nearest(
                    coords[:, query_idx], coords[:, candidate_idx], k
                )
            )
            # Spark passes timestamps in the session time zone, but only accepts UTC in the result.
            return func(
                tile, map(self_first, blocks) if own_row_first else blocks
            ).cast(output_schema)

        # Route tiles to their original partition: this preserves the sort's balanced load, unlike hash partitioning.
        routed = self.rows.withColumn(
            "_task", F.shiftright("_tile", ROW_BITS).cast("int")
        )
        return (
            routed.repartitionById(self.tasks, "_task")
            .groupBy("_task", "_tile")
            .applyInArrow(search_tile, schema)
        )


def build_tiles(points: DataFrame, n: int, n_candidates: int, k: int) -> Tiles:
    """Tile the ``n`` points, of which ``n_candidates`` are candidate neighbours. ``points`` is scanned three times."""
    k = min(k, n_candidates)
    n_tasks = task_count(
        points.sparkSession,
        n,
        fewest_rows=max(k, 64),
        most_rows=TILES_PER_TASK * TILE_ROWS,
    )
    n_tiles = max(n_tasks, n / TILE_ROWS)
    n_slabs = round(math.sqrt(n_tiles)) if n_tiles > MAX_TILES_IN_ONE_SLAB else 1
    row_offset = f"_place % {1 << ROW_BITS}"
    tiled = materialize(
        _partition_and_sort_points(points, n, n_slabs, n_tasks)
        .withColumn("_place", F.monotonically_increasing_id())
        # Slab and chunk indices are both non-decreasing within a partition, so their sum changes whenever either does.
        .withColumn(
            "_tile",
            F.expr(f"_place - {row_offset} + ({row_offset}) div {TILE_ROWS} + _slab"),
        )
        .drop("_place")
    )
    home = tiled.drop("_slab")
    if (n / TILE_ROWS + n_tasks + n_slabs) * BBOX_BYTES <= broadcast_limit(
        points.sparkSession
    ):
        probes = _build_probes(home, _TileBoxes.of(home, k), k)
    else:
        probes = _build_probes_via_strips(tiled, k)
    halo = _build_halo(*_salt_hot_tiles(probes, home.where("_offers"), n), k, n_tasks)
    return Tiles(home.unionByName(halo), k, n_tasks)


def search_without_halos(
    points: DataFrame,
    n: int,
    k: int,
    func: Callable[[pa.Table, Iterator[Neighbours]], pa.Table],
    schema: str,
) -> DataFrame:
    """Approximate `Tiles.apply` by searching each tile in isolation, with one shuffle and no materialization.

    Every point is both a query and a candidate. Only points near a tile boundary can miss true neighbours; they get
    the next nearest in their own tile instead.
    """
    min_rows = max(MIN_ISOLATED_TILE_ROWS, MIN_ISOLATED_TILE_ROWS * k // 16)
    tile_rows = max(min_rows, TILE_ROWS)
    n_tasks = task_count(
        points.sparkSession,
        n,
        fewest_rows=min_rows,
        most_rows=TILES_PER_TASK * tile_rows,
    )

    def search_tile(tile: pa.Table) -> list[pa.RecordBatch]:
        candidate_idx = _candidate_indices(tile, k)
        coords = _to_coordinates(tile)
        blocks = (
            block._replace(found=candidate_idx[block.found])
            for block in find_k_nearest(coords, coords[:, candidate_idx], k)
        )
        return func(tile, map(self_first, blocks)).to_batches()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = (
                pa.table(batch)
                if buffer is None
                else pa.concat_tables([buffer, pa.table(batch)])
            )
            while len(buffer) >= tile_rows + min_rows:
                yield from search_tile(buffer[:tile_rows])
                buffer = buffer[tile_rows:]
        if buffer:
            yield from search_tile(buffer)

    return _partition_and_sort_points(
        points, n, round(math.sqrt(max(n_tasks, n / tile_rows))), n_tasks
    ).mapInArrow(search_partition, schema)


def _partition_and_sort_points(
    points: DataFrame, n: int, n_slabs: int, n_tasks: int
) -> DataFrame:
    sort_keys = ["_slab", "_y", "_x", F.desc("_offers"), "_id"]
    return (
        _with_slabs(points, n, n_slabs)
        .repartitionByRange(n_tasks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def _with_slabs(points: DataFrame, n: int, n_slabs: int) -> DataFrame:
    """Add ``_slab`` by bucketing x on quantiles of a bounded sample. The boundaries affect performance, not results."""
    fraction = min(1.0, n_slabs * SAMPLED_POINTS_PER_SLAB / n)
    sample = (
        [x for (x,) in points.select("_x").sample(fraction, seed=0).collect()]
        if n_slabs > 1
        else []
    )
    boundaries = np.quantile(
        sample or [0.0], np.arange(1, n_slabs) / n_slabs, method="lower"
    ).tolist()
    return with_count_below(
        points,
        "_slab",
        "_x",
        complex_literal(boundaries, "array<double>"),
        len(boundaries),
    )


def _to_coordinates(rows: pa.Table) -> np.ndarray:
    return np.stack([rows["_x"].to_numpy(), rows["_y"].to_numpy()])


def _candidate_indices(rows: pa.Table, k: int) -> np.ndarray:
    """Return the row indices, ordered by ID, of the candidates that can be among any query's k nearest."""
    candidate_idx = np.flatnonzero(rows["_offers"].to_numpy())
    return candidate_idx[
        select_knn_candidates(
            _to_coordinates(rows)[:, candidate_idx],
            rows["_id"].to_numpy()[candidate_idx],
            k,
        )
    ]


def _compute_bounding_boxes(home: DataFrame, *keys: str) -> DataFrame:
    """Compute the count (``rows``) and bounding box (`BBOX_COLUMNS`) of the candidates in each group."""
    extents = (
        home.where("_offers")
        .groupBy(*keys)
        .agg(F.count("*"), F.min("_x"), F.min("_y"), F.max("_x"), F.max("_y"))
    )
    return extents.toDF(*keys, "rows", *BBOX_COLUMNS)


@dataclass(frozen=True)
class _TileBoxes:
    """The bounding box and count of each tile's candidate points."""

    tile: np.ndarray
    size: np.ndarray
    boxes: Boxes

    @classmethod
    def of(cls, home: DataFrame, k: int, group_col: str = "_tile") -> "_TileBoxes":
        tiles = (
            _compute_bounding_boxes(home, group_col)
            .toArrow()
            .to_pandas()
            .sort_values(group_col)
        )
        # Among tiles whose boxes collapse to the same point, only those with its k lowest IDs can contain neighbours.
        is_single_point = (tiles["west"] == tiles["east"]) & (
            tiles["south"] == tiles["north"]
        )
        n_preceding = tiles.groupby(list(BBOX_COLUMNS))["rows"].cumsum() - tiles["rows"]
        tiles = tiles[~is_single_point | (n_preceding < k)]
        # The middle axis lets NumPy broadcast many points against all the boxes at once.
        low, high = (
            tiles[corner_cols].to_numpy().T[:, None].copy()
            for corner_cols in (["west", "south"], ["east", "north"])
        )
        return cls(
            tiles[group_col].to_numpy(), tiles["rows"].to_numpy(), Boxes(low, high)
        )

    def select(self, chosen: np.ndarray) -> "_TileBoxes":
        return _TileBoxes(
            self.tile[chosen],
            self.size[chosen],
            Boxes(*(bound[..., chosen] for bound in self.boxes)),
        )

    def pages(self) -> "_TileBoxes":
        """Aggregate boxes and counts by page. Each page is identified by the index of its first tile."""
        starts = np.arange(0, len(self.tile), BOXES_PER_PAGE)
        low = np.minimum.reduceat(self.boxes.low, starts, -1)
        high = np.maximum.reduceat(self.boxes.high, starts, -1)
        return _TileBoxes(starts, np.add.reduceat(self.size, starts), Boxes(low, high))

    def on(self, pages: "_TileBoxes") -> "_TileBoxes":
        """Return the tiles that belong to the given pages."""
        indices = (pages.tile[:, None] + np.arange(BOXES_PER_PAGE)).ravel()
        return self.select(indices[indices < len(self.tile)])

    def gaps(self, boxes: Boxes) -> np.ndarray:
        """Return the minimum squared distance from each box to each tile."""
        return Boxes(boxes.low[..., None], boxes.high[..., None]).gap(self.boxes)

    def reach(self, boxes: Boxes, k: int) -> np.ndarray:
        """Return, per box, an upper bound on the squared distance from any point in it to its k-th nearest candidate."""
        max_distances = Boxes(boxes.low[..., None], boxes.high[..., None]).span(
            self.boxes
        )
        closest = np.argpartition(max_distances, min(k, len(self.tile)) - 1, axis=1)[
            :, :k
        ]
        max_distances = np.take_along_axis(max_distances, closest, axis=1)
        cumulative_counts = self.size[
            np.take_along_axis(closest, max_distances.argsort(axis=1), axis=1)
        ].cumsum(axis=1)
        return np.sort(max_distances, axis=1).min(
            axis=1, where=cumulative_counts >= k, initial=np.inf
        )

    def near(self, box: Boxes, k: int, max_sq_distance: float = np.inf) -> "_TileBoxes":
        """Return the tiles within ``max_sq_distance`` that may contain a k-nearest neighbour of a point in the box."""
        return self.select(
            self.gaps(box)[0] <= min(max_sq_distance, self.reach(box, k)[0])
        )


def _build_probes(home: DataFrame, boxes: _TileBoxes, k: int) -> DataFrame:
    """Return one row for each query location and each other ``_tile`` that may contain some of its neighbours."""
    broadcast_boxes = home.sparkSession.sparkContext.broadcast(
        (boxes.tile, boxes.size, *boxes.boxes)
    )
    pages = boxes.pages()

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_ids, sizes, low, high = broadcast_boxes.value
        all_tiles = _TileBoxes(tile_ids, sizes, Boxes(low, high))
        # Any subset of a tile gives valid bounds, so batches are processed as stored, without a shuffle.
        for batch in batches:
            row_tile_ids = batch["_tile"].to_numpy()
            for home_tile in np.unique(row_tile_ids):
                chunk = pa.Table.from_batches([batch.filter(row_tile_ids == home_tile)])
                nearby_tiles = all_tiles.on(
                    pages.near(Boxes.around(_to_coordinates(chunk)), k)
                )
                if probes := list(
                    _generate_tile_probes(chunk, home_tile, nearby_tiles, k)
                ):
                    yield pa.concat_batches(probes)

    return home.select("_tile", *POINT_COLUMNS).mapInArrow(
        emit_probes, "_tile bigint, _home bigint, _x double, _y double, _reach double"
    )


def _build_probes_via_strips(tiled: DataFrame, k: int) -> DataFrame:
    """Like `_build_probes`, but join the tile boxes and broadcast only the strip boxes (at most tasks + slabs)."""
    partition_prefix = f"shiftleft(shiftright(_tile, {ROW_BITS}), {ROW_BITS})"
    home = tiled.withColumn(
        "_strip", F.expr(f"{partition_prefix} + {STRIP_FLAG} + _slab")
    )
    strip_probes = materialize(
        _build_probes(home, _TileBoxes.of(home, k, "_strip"), k).withColumnRenamed(
            "_tile", "_strip"
        )
    )
    dx = F.expr("greatest(west - _x, _x - east, 0D)")
    dy = F.expr("greatest(south - _y, _y - north, 0D)")
    tile_probes = adaptive_join(
        strip_probes, _compute_bounding_boxes(home, "_strip", "_tile"), ["_strip"]
    ).where("_tile != _home")
    within_radius = tile_probes.where(dx * dx + dy * dy <= F.col("_reach"))
    return within_radius.select("_tile", "_home", "_x", "_y", "_reach")


def _generate_tile_probes(
    rows: pa.Table, home_tile: int, tiles: _TileBoxes, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield probes for a subset of the rows in ``home_tile``. Queries far from the boundary skip the search."""
    query_coords = _to_coordinates(
        rows.filter(rows["_asks"])
        .group_by(["_x", "_y"], use_threads=False)
        .aggregate([])
    )
    if not query_coords.size:
        return
    candidate_coords = _to_coordinates(rows)[:, _candidate_indices(rows, k)]
    tiles = tiles.near(Boxes.around(query_coords), k)
    other_tiles = tiles.select(tiles.tile != home_tile)
    if candidate_coords.shape[1] < k:
        yield from _generate_probes_within_radius(
            query_coords, np.full(query_coords.shape[1], np.inf), home_tile, tiles, k
        )
        return
    blocks = find_k_nearest(
        query_coords,
        candidate_coords,
        k,
        skip=lambda box, reach: not (other_tiles.gaps(box) <= reach).any(),
    )
    # Only the k-th distance is needed. Copy it, since a view would keep all k distances of its block in memory.
    if boundary_queries := [
        (block.rows, block.squared[:, -1].copy()) for block in blocks
    ]:
        indices, reach = map(np.concatenate, zip(*boundary_queries))
        yield from _generate_probes_within_radius(
            query_coords[:, indices], reach, home_tile, tiles, k
        )


def _generate_probes_within_radius(
    query_coords: np.ndarray,
    reach: np.ndarray,
    home_tile: int,
    tiles: _TileBoxes,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield probes to the other tiles within each query's squared radius ``reach``, tightened using the tile boxes."""
    box = Boxes.around(query_coords)
    tiles = tiles.near(box, k, reach.max())
    if (tiles.tile == home_tile).all():
        return
    if len(reach) > 1 and len(reach) * len(tiles.tile) > BLOCK_DISTANCES:
        for half in bisect_points(query_coords, box):
            yield from _generate_probes_within_radius(
                query_coords[:, half], reach[half], home_tile, tiles, k
            )
        return
    point_boxes = Boxes(query_coords, query_coords)
    reach = np.minimum(reach, tiles.reach(point_boxes, k))
    query_idx, tile_idx = np.nonzero(
        (tiles.gaps(point_boxes) <= reach[:, None]) & (tiles.tile != home_tile)
    )
    columns = [
        tiles.tile[tile_idx],
        np.full(len(query_idx), home_tile),
        *query_coords[:, query_idx],
        reach[query_idx],
    ]
    yield pa.record_batch(columns, names=["_tile", "_home", "_x", "_y", "_reach"])


def _build_halo(
    probes: DataFrame, offers: DataFrame, k: int, n_tasks: int
) -> DataFrame:
    """Return the candidates that match the probes, once per requesting tile, with ``_tile`` set to that tile."""
    schema = offers.drop("_share").schema
    output_schema = arrow_schema(schema)

    def match_probes(tile_probes: pa.Table, tile: pa.Table) -> pa.Table:
        if not tile_probes.num_rows:
            return output_schema.empty_table()
        candidate_idx = _candidate_indices(tile, k)
        reach = tile_probes["_reach"].to_numpy()
        home_tiles, home_idx = np.unique(
            tile_probes["_home"].to_numpy(), return_inverse=True
        )
        matches = []
        for block in find_k_nearest(
            _to_coordinates(tile_probes),
            _to_coordinates(tile)[:, candidate_idx],
            min(k, len(candidate_idx)),
        ):
            pair_keys = (
                home_idx[block.rows, None] * tile.num_rows + candidate_idx[block.found]
            )
            matches.append(
                np.unique(pair_keys[block.squared <= reach[block.rows, None]])
            )
        destination_idx, row_idx = np.divmod(
            np.unique(np.concatenate(matches)), tile.num_rows
        )
        overrides = {
            "_tile": home_tiles[destination_idx],
            "_asks": np.zeros(len(row_idx), dtype=bool),
        }
        return pa.table(
            {name: tile[name].take(row_idx) for name in output_schema.names} | overrides
        ).cast(output_schema)

    probe_groups, candidate_groups = (
        df.repartition(n_tasks, "_tile", "_share").groupBy("_tile", "_share")
        for df in (probes, offers)
    )
    return probe_groups.cogroup(candidate_groups).applyInArrow(match_probes, schema)


def _salt_hot_tiles(
    probes: DataFrame, offers: DataFrame, n: int
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``_share``, which spreads a hot tile's probes across replicas of that tile to reduce skew."""
    max_probes_per_tile = n
    if max_probes_per_tile > PROBES_PER_GROUP:
        probes, (max_probes_per_tile,) = materialize_with_totals(probes, F.lit(1))
    if max_probes_per_tile <= PROBES_PER_GROUP:
        return probes.withColumn("_share", F.lit(0)), offers.withColumn(
            "_share", F.lit(0)
        )
    salt_counts = probes.groupBy("_tile").agg(
        F.expr(f"int(ceil(count(*) / {PROBES_PER_GROUP})) AS _shares")
    )
    hot_tiles = materialize_with_size(salt_counts.where("_shares > 1"))

    def with_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        return (
            adaptive_join(rows, hot_tiles, ["_tile"], "left")
            .withColumn("_share", F.expr(salt_expr))
            .drop("_shares")
        )

    return (
        with_salt(probes, "pmod(hash(_home), coalesce(_shares, 1))"),
        with_salt(offers, "explode(sequence(0, coalesce(_shares, 1) - 1))"),
    )
