"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

The trie is traversed in node pairs, accumulating the Hamming distance between their prefixes. A pair that exceeds the
distance budget is pruned along with its descendants. Spark traverses the upper levels as a DataFrame of node pairs,
descending further where fingerprints are dense. Once both subtrees of a pair are small, one task finishes them.

Most of those pairs have exhausted the budget and can only link leaves with identical suffixes. They receive only the
few leaves whose suffix is duplicated, so with a budget of 2 each leaf is replicated about log n times.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import adaptive_join
from plumbline.operators.keys import find_duplicates
from plumbline.runtime import materialize, materialize_with_totals, task_count

BITS = 64
STRIDE = 4
MAX_SUBTREE_LEAVES = 1 << 15
MAX_FRONTIER_PAIRS = 1 << 17
FEWEST_TASK_LEAVES = 10_000
MOST_TASK_LEAVES = 2_000_000


def hamming_links(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_SUBTREE_LEAVES
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance`` bits.

    The input is a single column of distinct bigints. Each task holds two subtrees of at most ``max_leaves``
    fingerprints at a time and returns a spanning forest of their matching pairs rather than every pair.
    """
    leaves = fingerprints.toDF("leaf")
    pairs = leaves.sparkSession.range(1).selectExpr("0L AS a", "0L AS b", "0 AS errors")
    edge_dfs = []
    for depth in range(STRIDE, BITS + 1, STRIDE):
        node_leaves = leaves.withColumn(
            "node", F.shiftrightunsigned("leaf", BITS - depth)
        )
        children = _expand_node_pairs(
            pairs, node_leaves.groupBy("node").count(), max_distance
        )
        is_small = F.greatest("size_a", "size_b") <= max_leaves
        small_pair_size = F.when(is_small, F.col("size_a") + F.col("size_b"))
        children, (num_ready_leaves, num_large_pairs) = materialize_with_totals(
            children, small_pair_size, ~is_small
        )
        num_tasks = task_count(
            leaves.sparkSession, num_ready_leaves, FEWEST_TASK_LEAVES, MOST_TASK_LEAVES
        )
        if num_ready_leaves or not num_large_pairs:
            edge_dfs.append(
                _join_subtrees(
                    children.filter(is_small),
                    node_leaves,
                    depth,
                    max_distance,
                    num_tasks,
                )
            )
        if not num_large_pairs:
            break
        pairs = children.filter(~is_small)
        leaves = materialize(_get_subtree_leaves(pairs, node_leaves).select("leaf"))
    return reduce(DataFrame.union, edge_dfs)


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Return the pairs of existing nodes `STRIDE` levels down that are within ``max_distance``, with their sizes."""
    branches = F.sequence(F.lit(0), F.lit((1 << STRIDE) - 1))
    left = pairs.select("a", "b", "errors", F.explode(branches).alias("turn_a"))
    valid_branches = F.filter(
        branches,
        lambda x: left.errors + F.bit_count(x.bitwiseXOR(left.turn_a)) <= max_distance,
    )
    children = left.withColumn("turn_b", F.explode(valid_branches)).selectExpr(
        f"shiftleft(a, {STRIDE}) | turn_a AS a",
        f"shiftleft(b, {STRIDE}) | turn_b AS b",
        "errors + bit_count(turn_a ^ turn_b) AS errors",
        "a != b OR turn_a <= turn_b AS unmirrored",
    )
    children = children.filter("unmirrored").drop("unmirrored")
    return children.join(nodes.toDF("a", "size_a"), "a").join(
        nodes.toDF("b", "size_b"), "b"
    )


def _get_subtree_leaves(pairs: DataFrame, node_leaves: DataFrame) -> DataFrame:
    return adaptive_join(
        node_leaves,
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(),
        ["node"],
        "semi",
    )


def _join_subtrees(
    pairs: DataFrame,
    node_leaves: DataFrame,
    depth: int,
    max_distance: int,
    num_tasks: int,
) -> DataFrame:
    """Co-locate the leaves of each node pair and finish the traversal within that partition."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prefix_distance, sides in zip(
                batch["errors"].to_pylist(), batch["sides"]
            ):
                subtrees = [
                    np.sort(side.values.to_numpy().view(np.uint64)) for side in sides
                ]
                leaves = np.concatenate(
                    sorted(subtrees, key=lambda subtree: subtree[0])
                )
                roots = np.arange(len(leaves))
                for first, second in find_close_leaf_pairs(
                    leaves, depth, max_distance - prefix_distance
                ):
                    roots = _union_sets(roots, first, second)
                non_roots = np.flatnonzero(roots != np.arange(len(leaves)))
                values = leaves.view(np.int64)
                yield pa.record_batch(
                    {"a": values[non_roots], "b": values[roots[non_roots]]}
                )

    with_suffix = _get_subtree_leaves(pairs, node_leaves).withColumn(
        "rest", F.col("leaf").bitwiseAND((1 << BITS - depth) - 1)
    )
    suffix_duplicates = find_duplicates(with_suffix, "rest", "twins").drop("twins")
    candidates = with_suffix.withColumn("spent", F.lit(False)).union(
        suffix_duplicates.withColumn("spent", F.lit(True))
    )
    subtrees = candidates.groupBy("node", "spent").agg(
        F.collect_list("leaf").alias("leaves")
    )
    pair_nodes = pairs.selectExpr(
        "*",
        "explode(array_distinct(array(a, b))) AS node",
        f"errors = {max_distance} AS spent",
    )
    sides = pair_nodes.join(subtrees, ["node", "spent"])
    grouped = sides.repartition(num_tasks, "a", "b").groupBy("a", "b", "errors")
    return grouped.agg(F.collect_list("leaves").alias("sides")).mapInArrow(
        find_edges, "a bigint, b bigint"
    )


def find_close_leaf_pairs(
    leaves: np.ndarray, depth: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of leaf pairs that differ in at most ``budget`` of the bits below ``depth``.

    The sorted leaves belong to either one node (a self-join) or two nodes (joined with each other). Each node is an
    index range into the leaves. The frontier has one column per pair, holding both ranges and the remaining budget.
    """
    size = len(leaves)
    first_node_size = np.count_nonzero(
        leaves >> (BITS - depth) == leaves[0] >> (BITS - depth)
    )
    stack = [
        (
            BITS - depth,
            np.array(
                [[0], [first_node_size], [first_node_size % size], [size], [budget]],
                np.int32,
            ),
        )
    ]
    while stack:
        height, frontier = stack.pop()
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        first, _, second, _, remaining_budget = frontier[:, is_leaf_pair]
        # A node with a single leaf has only one path, so compare all remaining bits at once.
        distance = np.bitwise_count(
            (leaves[first] ^ leaves[second]) & ((1 << height) - 1)
        )
        is_match = (distance <= remaining_budget) & (first != second)
        if is_match.any():
            yield first[is_match], second[is_match]
        if not is_leaf_pair.all():
            children = _expand_frontier(
                frontier[:, ~is_leaf_pair], leaves >> (height - 1) & 1
            )
            for start in range(0, children.shape[1], MAX_FRONTIER_PAIRS):
                stack.append(
                    (height - 1, children[:, start : start + MAX_FRONTIER_PAIRS])
                )


def _expand_frontier(frontier: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Return the child node pairs within the distance budget, given each leaf's next bit."""
    a_start, a_stop, b_start, b_stop, budget = frontier
    cum_ones = np.concatenate([[0], np.cumsum(bits, dtype=np.int32)], dtype=np.int32)
    a_split = a_stop - cum_ones[a_stop] + cum_ones[a_start]
    b_split = b_stop - cum_ones[b_stop] + cum_ones[b_start]
    children = []
    for a_bit, (a_from, a_to) in enumerate([(a_start, a_split), (a_split, a_stop)]):
        for b_bit, (b_from, b_to) in enumerate([(b_start, b_split), (b_split, b_stop)]):
            remaining_budget = budget - (a_bit ^ b_bit)
            is_valid = (
                (a_from < a_to)
                & (b_from < b_to)
                & (remaining_budget >= 0)
                & (a_from <= b_from)
            )
            children.append(
                np.stack(
                    [
                        row[is_valid]
                        for row in (a_from, a_to, b_from, b_to, remaining_budget)
                    ]
                )
            )
    return np.hstack(children)


def _union_sets(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. On input and output, ``roots`` maps each element to the minimum of its set."""
    while not np.array_equal(first := roots[first], second := roots[second]):
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
