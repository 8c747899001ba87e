"""Approximate nearest-neighbour search by cosine similarity, using a forest of random-projection trees.

The forest is fitted on a bounded sample, and every row is then assigned to one leaf of each tree. A query probes
leaves in the order of the forest's priority queue. Spark cogroups the rows and queries by leaf and ranks them exactly;
a large leaf is split into blocks, all of which are searched. Ties go to the smaller id, so only the first k + 1
duplicates of a vector can appear in any result, and only those are sent to the leaves.

The number of leaves to probe depends on the data, so it is calibrated: a sample of the queries is run by brute force
against all rows, and the search probes as many leaves as it takes to reach the target recall on that sample.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from plumbline.functions.conditions import is_finite_array, quoted
from plumbline.functions.design import complex_literal
from plumbline.llm.projection_trees import Forest
from plumbline.llm.training import bounded_sample
from plumbline.operators.keys import split_by_group_size
from plumbline.runtime import materialize, materialize_with_totals, task_count

# The number of vector components per block, and the number of similarities computed per step.
BLOCK_VALUES = 1 << 20
STEP_VALUES = 1 << 20
SAMPLE_ROWS_PER_LEAF = 4
# Rounding in matrix products varies by position, so candidates within this tolerance of the k-th score are rescored.
ROUNDING_TOLERANCE = 1e-12
FEWEST_TASK_ROWS, MOST_TASK_ROWS = 2_000, 200_000


@dataclass(frozen=True)
class VectorIndex:
    """A fitted forest and the materialized rows, with columns ``id``, ``vector`` and ``leaves``."""

    forest: Forest
    rows: DataFrame
    id_col: str
    vector_col: str

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        trial_queries: int = 256,
        seed: int = 42,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, the id and the exact cosine ``score`` of each query's top ``k`` matches.

        Queries must have the columns of the indexed table and are cleaned by the same rules. A query never matches its
        own id, ties go to the smaller id, and if there are fewer than ``k`` other rows, all are returned. The search
        is calibrated to reach ``recall`` on a seeded sample of at most ``trial_queries`` queries.
        """
        valid_queries, (count,) = materialize_with_totals(
            _clean_vectors(queries, self.id_col, self.vector_col), F.lit(1)
        )
        forest = self.forest
        rows = _drop_excess_duplicates(self.rows, k)
        query_sample = bounded_sample(
            valid_queries, count, trial_queries, "id", seed
        ).toArrow()
        depths = _true_neighbour_probe_depths(forest, rows, query_sample, k)
        leaf_sizes = _leaf_sizes(rows, forest)
        n_probes = depths[math.ceil(recall * len(depths)) - 1] if depths else 1
        routed_queries = _with_leaves(
            valid_queries,
            forest,
            lambda vectors: [
                _select_probe_leaves(forest, leaf_sizes, query, n_probes, k)
                for query in vectors
            ],
        )
        candidates = _rank_within_leaves(forest, rows, leaf_sizes, routed_queries, k)
        return _top_k_per_query(candidates, k).select(
            "query_id", "rank", F.col("id").alias(self.id_col), "score"
        )

    def recall_of(
        self,
        found: DataFrame,
        queries: DataFrame,
        k: int,
        trial_queries: int = 256,
        seed: int = 0,
    ) -> float:
        """Estimate the recall@k of a `search` result on a separate sample of its queries."""
        valid_queries = _clean_vectors(queries, self.id_col, self.vector_col)
        query_sample = bounded_sample(
            valid_queries, valid_queries.count(), trial_queries, "id", seed
        ).toArrow()
        ground_truth, (count,) = materialize_with_totals(
            _brute_force_knn(_drop_excess_duplicates(self.rows, k), query_sample, k),
            F.lit(1),
        )
        pairs = found.select("query_id", F.col(quoted(self.id_col)).alias("id"))
        return (
            pairs.join(F.broadcast(ground_truth), ["query_id", "id"], "semi").count()
            / count
            if count
            else 1.0
        )


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    trees: int = 8,
    sample_rows: int = 32_768,
    seed: int = 42,
) -> VectorIndex:
    """Index all rows using a forest fitted on a seeded sample of at most ``sample_rows`` rows.

    For n rows, each tree has about sqrt(n) leaves, limited by the sample size.
    Rows are dropped if their id is null, or their vector is null, zero or contains a null or non-finite value.
    Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are zero-padded. Other columns are
    ignored, and searching the index of an empty table returns no results.
    """
    valid_vectors, (count,) = materialize_with_totals(
        _clean_vectors(vectors, id_col, vector_col), F.lit(1)
    )
    sample = _normalize_vectors(
        bounded_sample(valid_vectors, count, sample_rows, "id", seed)
        .toArrow()
        .sort_by("id")["vector"]
    )
    depth = max(
        1,
        min(
            count.bit_length() // 2,
            (len(sample) // SAMPLE_ROWS_PER_LEAF).bit_length() - 1,
        ),
    )
    forest = Forest.fit(sample, trees, depth, seed)
    rows = _with_leaves(
        valid_vectors, forest, lambda unit_vectors: list(forest.leaves(unit_vectors))
    )
    return VectorIndex(forest, rows, id_col, vector_col)


def _clean_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = vectors.select(quoted(id_col), quoted(vector_col)).toDF("id", "vector")
    is_valid = f"id IS NOT NULL AND {is_finite_array('vector')} AND (array_max(vector) > 0 OR array_min(vector) < 0)"
    return rows.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _drop_excess_duplicates(rows: DataFrame, k: int) -> DataFrame:
    """Keep at most k + 1 duplicates of each vector. Only vectors that exceed this limit are shuffled."""
    small_groups, large_groups = split_by_group_size(
        rows.withColumn("digest", F.xxhash64("vector")), ["digest"], k + 1
    )
    if large_groups is None:
        return rows
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return small_groups.union(
        materialize(
            large_groups.withColumn("copy", row_number)
            .filter(f"copy <= {k + 1}")
            .drop("copy")
        )
    ).drop("digest")


def _brute_force_knn(rows: DataFrame, query_sample: pa.Table, k: int) -> DataFrame:
    """Return the exact ``k`` nearest rows, with their ``leaves``, for a small query sample sent to every task."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_k_nearest(query_sample, pa.table(batch), k).to_batches()

    return _top_k_per_query(
        rows.mapInArrow(search_batches, f"{_result_schema(rows)}, leaves array<int>"), k
    )


def _true_neighbour_probe_depths(
    forest: Forest, rows: DataFrame, query_sample: pa.Table, k: int
) -> list[int]:
    """Return the number of probes needed to reach each of the queries' true ``k`` nearest rows, in ascending order."""
    neighbour_leaves, depths = defaultdict(list), []
    for row in _brute_force_knn(rows, query_sample, k).collect():
        neighbour_leaves[row.query_id].append(set(row.leaves))
    for query_id, query in zip(
        query_sample["id"].to_pylist(),
        _normalize_vectors(query_sample["vector"], forest.dimensions),
    ):
        remaining, leaves = neighbour_leaves[query_id], enumerate(
            forest.visit(query), 1
        )
        while remaining:
            depth, leaf = next(leaves)
            depths += [depth for leaf_set in remaining if leaf in leaf_set]
            remaining = [leaf_set for leaf_set in remaining if leaf not in leaf_set]
    return sorted(depths)


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int | None = None
) -> np.ndarray:
    """L2-normalize the vectors in double precision, then pad or truncate them to ``dimensions``."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=dimensions or 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    # Scaling by a power of two is exact, and prevents overflow or underflow when extreme values are squared.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dimensions]


def _with_leaves(
    rows: DataFrame, forest: Forest, select_leaves: Callable[[np.ndarray], list]
) -> DataFrame:
    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(
            select_leaves(_normalize_vectors(vectors, forest.dimensions)),
            pa.list_(pa.int32()),
        )

    return materialize(
        rows.withColumn("leaves", F.arrow_udf(assign_leaves, "array<int>")("vector"))
    )


def _leaf_sizes(rows: DataFrame, forest: Forest) -> np.ndarray:
    counts = (
        rows.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
    )
    return np.bincount(counts["leaf"], counts["count"], forest.thresholds.size).astype(
        np.int64
    )


def _select_probe_leaves(
    forest: Forest, leaf_sizes: np.ndarray, query: np.ndarray, n_probes: int, k: int
) -> list[int]:
    """Return the non-empty leaves among the first ``n_probes``, continuing until one tree yields over ``k`` rows."""
    n_trees, leaves_per_tree = forest.thresholds.shape
    selected, candidate_counts = [], [0] * n_trees
    for depth, leaf in enumerate(forest.visit(query), 1):
        if size := leaf_sizes.item(leaf):
            selected.append(leaf)
            candidate_counts[leaf // leaves_per_tree] += size
        if depth >= n_probes and max(candidate_counts) > k:
            break
    return selected


def _rank_within_leaves(
    forest: Forest, rows: DataFrame, row_counts: np.ndarray, queries: DataFrame, k: int
) -> DataFrame:
    """Return each query's top ``k`` candidates from every row block of the leaves it probes."""

    def count_blocks(counts: np.ndarray) -> Column:
        return F.get(
            complex_literal(
                (-(-counts * forest.dimensions // BLOCK_VALUES)).tolist(), "array<int>"
            ),
            "leaf",
        )

    def group_by_block(
        df: DataFrame,
        block_col: str,
        n_blocks: Column,
        other_block_col: str,
        n_other_blocks: Column,
    ) -> GroupedData:
        exploded = df.select("id", "vector", F.explode("leaves").alias("leaf")).filter(
            n_other_blocks > 0
        )
        bucketed = exploded.withColumn(block_col, F.pmod(F.hash("id"), n_blocks))
        replicated = bucketed.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
        )
        return replicated.repartition(n_partitions, *group_keys).groupBy(*group_keys)

    def rank_block(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _find_k_nearest(query_block, row_block.select(["id", "vector"]), k)

    group_keys = ["leaf", "row_block", "query_block"]
    query_counts = _leaf_sizes(queries, forest)
    n_partitions = task_count(
        rows.sparkSession,
        int(row_counts.sum() + query_counts.sum()),
        FEWEST_TASK_ROWS,
        MOST_TASK_ROWS,
    )
    row_blocking = ("row_block", count_blocks(row_counts))
    query_blocking = ("query_block", count_blocks(query_counts))
    cogrouped = group_by_block(queries, *query_blocking, *row_blocking).cogroup(
        group_by_block(rows, *row_blocking, *query_blocking)
    )
    return cogrouped.applyInArrow(rank_block, _result_schema(rows))


def _result_schema(rows: DataFrame) -> str:
    id_type = rows.schema["id"].dataType.simpleString()
    return f"query_id {id_type}, score double, id {id_type}"


def _find_k_nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows, with ``query_id`` and ``score`` added and ``vector`` dropped."""
    rows = rows.sort_by("id")
    targets = _normalize_vectors(rows["vector"])
    ids = rows["id"].to_numpy()
    batch_size = max(1, STEP_VALUES // max(1, len(rows)))
    results = []
    for start in range(0, max(1, len(queries)), batch_size):
        batch = queries[start : start + batch_size]
        non_self_mask = batch["id"].to_numpy()[:, None] != ids
        query_idx, neighbour_idx, scores = _top_k_pairs(
            _normalize_vectors(batch["vector"], targets.shape[1]),
            targets,
            non_self_mask,
            k,
        )
        matches = (
            rows.drop_columns("vector")
            .take(neighbour_idx)
            .add_column(0, "score", pa.array(scores))
        )
        results.append(matches.add_column(0, "query_id", batch["id"].take(query_idx)))
    return pa.concat_tables(results)


def _top_k_pairs(
    sources: np.ndarray, targets: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return indices and dot products of each source's top ``k`` allowed targets; ties go to the earlier target."""
    approx_scores = np.where(allowed, sources @ targets.T, -np.inf)
    kth_score = (
        np.partition(approx_scores, -k, axis=1)[:, [-k]]
        if len(targets) > k
        else -np.inf
    )
    source_idx, target_idx = np.nonzero(
        allowed & (approx_scores >= kth_score - ROUNDING_TOLERANCE)
    )
    batches = np.array_split(
        np.arange(len(target_idx)),
        len(target_idx) * targets.shape[1] // STEP_VALUES + 1,
    )
    scores = np.concatenate(
        [
            np.sum(sources[source_idx[batch]] * targets[target_idx[batch]], axis=1)
            for batch in batches
        ]
    )
    order = np.lexsort((target_idx, -scores, source_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(source_idx, source_idx) < k]
    return source_idx[top_k], target_idx[top_k], scores[top_k]


def _top_k_per_query(found: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct rows per query. Spark applies the limit both before and after the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()
