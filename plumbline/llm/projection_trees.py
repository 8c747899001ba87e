"""A forest of random-projection trees with best-first leaf traversal."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees over unit vectors, with a random direction per level and a split threshold per node.

    ``directions`` has shape (trees, depth, dimensions). ``thresholds`` has shape (trees, nodes), where node 1 is the
    root and node i has children 2i and 2i + 1. Leaf ids are consecutive across the whole forest, in tree order.
    """

    directions: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Fit a forest by splitting each node at the median projection of the sample vectors that reach it."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        directions = rng.standard_normal((trees, depth, dimensions))
        if depth <= dimensions:
            directions = np.linalg.qr(directions.mT).Q.mT
        directions = directions / np.linalg.norm(directions, axis=2, keepdims=True)
        thresholds = np.zeros((trees, 1 << depth))
        for tree_directions, tree_thresholds in zip(directions, thresholds):
            nodes = np.ones(len(sample), np.int64)
            for projections in tree_directions @ sample.T:
                order = np.lexsort((projections, nodes))
                active_nodes, starts, counts = np.unique(
                    nodes[order], return_index=True, return_counts=True
                )
                lower = order[starts + (counts - 1) // 2]
                upper = order[starts + counts // 2]
                tree_thresholds[active_nodes] = (
                    projections[lower] + projections[upper]
                ) / 2
                nodes = 2 * nodes + (projections > tree_thresholds[nodes])
        return cls(directions, thresholds)

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors."""
        return self.directions.shape[2]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        num_trees, leaves_per_tree = self.thresholds.shape
        nodes = np.ones((len(vectors), num_trees), np.int32)
        for directions in self.directions.swapaxes(0, 1):
            nodes = 2 * nodes + (
                vectors @ directions.T > self.thresholds[np.arange(num_trees), nodes]
            )
        return nodes + leaves_per_tree * (np.arange(num_trees, dtype=np.int32) - 1)

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue shared by all trees.

        A branch's cost is the sum of squared distances from the query to the split planes crossed to reach it.
        """
        num_trees, leaves_per_tree = self.thresholds.shape
        projections = (self.directions @ query).tolist()
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = projections[tree][
                    node.bit_length() - 1
                ] - self.thresholds.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + leaves_per_tree * (tree - 1)
