"""Fit one regression per sample, computing neighbour means from that sample's rows only.

A nearest-neighbour search per sample would repeat the most expensive step hundreds of times. Instead, the search runs
once on the full table and returns far more than k candidates per row. A row's neighbours within a sample are the first
k candidates that belong to it. Samples that run out of candidates are reported so the caller can increase the depth.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from plumbline.functions.factor import Factor, shrink
from plumbline.functions.proximity import Neighbours
from plumbline.operators.least_squares import collect_factors, merge_factors
from plumbline.operators.neighbours import value_matrix
from plumbline.operators.resampling import packed_membership
from plumbline.operators.summaries import SUMMARY_TYPES
from plumbline.operators.tiling import Tiles
from plumbline.runtime import to_arrow_batch, arrow_schema, materialize

# Acceptable probability that some candidate list is too short, requiring a second, deeper search.
RETRY_CHANCE = 0.01
RANKS_PER_STEP = 16
ROWS_PER_FACTOR_STEP = 2048


def search_depth(n: int, fractions: Sequence[float], k: int) -> int:
    """Estimate how many candidates are needed per row to find k neighbours in every sample.

    ``fractions`` gives each sample's size as a fraction of the ``n`` rows.
    """

    def estimate_incomplete_rows(n_candidates: int) -> float:
        return n * sum(
            n_samples
            * fraction
            * math.comb(n_candidates, n_hits)
            * fraction**n_hits
            * (1 - fraction) ** (n_candidates - n_hits)
            for fraction, n_samples in Counter(fractions).items()
            for n_hits in range(k - 1)
        )

    depth = k
    while depth < n and estimate_incomplete_rows(depth - 1) > RETRY_CHANCE:
        depth += RANKS_PER_STEP
    return min(depth, n)


def sample_factors(
    tiles: Tiles,
    n_samples: int,
    features: Sequence[str],
    mean_cols: Sequence[str],
    label: str,
    k: int,
) -> tuple[dict[int, Factor], dict[int, int]]:
    """Compute each sample's factor, using ``features`` followed by the k-neighbour means of ``mean_cols`` as features.

    Tile rows must include the ``samples`` bitmask from `draw_samples`; samples should be in ascending order of size.
    Returns two dicts keyed by sample: the factors, and the counts of rows skipped for having fewer than k neighbours.
    """
    output_ddl = f"sample int, found_all boolean, {SUMMARY_TYPES}"
    schema = arrow_schema(output_ddl)
    stride = len(features) + len(mean_cols) + 2

    def factorize_tile(tile: pa.Table, blocks: Iterator[Neighbours]) -> pa.Table:
        bitmasks = packed_membership(tile["samples"])
        values = _downcast_if_exact(value_matrix(tile, mean_cols), k)
        features_and_label = value_matrix(tile, [*features, label])
        factors, (valid_counts, skipped_counts) = [
            np.empty((0, stride))
        ] * n_samples, np.zeros((2, n_samples), dtype=int)
        for batch in _batch_blocks(blocks):
            block_results = [
                _sum_neighbours_by_sample(block, bitmasks, n_samples, values, k)
                for block in batch
            ]
            sums, in_sample, is_valid = (
                np.concatenate(arrays, axis=-1) for arrays in zip(*block_results)
            )
            batch_values = features_and_label[
                np.concatenate([block.rows for block in batch])
            ].T
            design = np.vstack(
                [
                    np.ones(batch_values.shape[1]),
                    batch_values[:-1],
                    sums[0],
                    batch_values[-1],
                ]
            )
            valid_counts += is_valid.sum(axis=1)
            skipped_counts += (in_sample & ~is_valid).sum(axis=1)
            for sample in range(n_samples):
                design[-1 - len(mean_cols) : -1] = np.divide(
                    sums[sample], k, dtype=float
                )
                factors[sample] = shrink(
                    np.hstack(
                        [factors[sample].T, design.compress(is_valid[sample], axis=1)]
                    ).T
                )
        factor_rows = [
            (sample, True, valid_counts[sample], stride, factors[sample].ravel())
            for sample in np.flatnonzero(valid_counts)
        ]
        skipped_count_rows = [
            (sample, False, skipped_counts[sample], stride, np.zeros(stride))
            for sample in np.flatnonzero(skipped_counts)
        ]
        return pa.Table.from_batches(
            [to_arrow_batch(factor_rows + skipped_count_rows, schema)]
        )

    # Materialize first: merging in the same stage would leave a second Python worker idle during each task's search.
    keys = ["sample", "found_all"]
    tile_factors_df = materialize(tiles.apply(factorize_tile, output_ddl))
    results = collect_factors(merge_factors(tile_factors_df, keys), keys)
    return (
        {
            sample: factor
            for (sample, found_all), factor in results.items()
            if found_all
        },
        {
            sample: factor.n
            for (sample, found_all), factor in results.items()
            if not found_all
        },
    )


def _downcast_if_exact(values: np.ndarray, k: int) -> np.ndarray:
    """Downcast to float32, which is twice as fast, if every sum of k values remains exactly representable."""
    is_exact = (values == np.rint(values)).all() and np.abs(values).max() * k <= 1 << 24
    return values.astype(np.float32) if is_exact else values


def _batch_blocks(blocks: Iterator[Neighbours]) -> Iterator[list[Neighbours]]:
    """Group blocks into batches of about `ROWS_PER_FACTOR_STEP` rows."""
    batch, n_rows = [], 0
    for block in blocks:
        batch.append(block)
        n_rows += len(block.rows)
        if n_rows >= ROWS_PER_FACTOR_STEP:
            yield batch
            batch, n_rows = [], 0
    if batch:
        yield batch


def _sum_neighbours_by_sample(
    block: Neighbours, bitmasks: np.ndarray, n_samples: int, values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum ``values`` over each row's k nearest neighbours within each sample.

    Returns the sums, indexed by (sample, value, row), and two masks indexed by (sample, row): whether the row is in
    the sample, and whether it also has k neighbours there. Only the bitmasks of this block's rows and their
    neighbours are unpacked.
    """
    unique_neighbours, inverse_indices = np.unique(block.found, return_inverse=True)
    neighbour_membership, row_membership = (
        np.unpackbits(bitmasks[rows], 1, n_samples, "little")
        for rows in (unique_neighbours, block.rows)
    )
    values = values[unique_neighbours]
    remaining = row_membership.astype(np.min_scalar_type(k)) * k
    sums = np.zeros(
        (len(block.rows), values.shape[1], neighbour_membership.shape[1]), values.dtype
    )
    for start in range(0, block.found.shape[1], RANKS_PER_STEP):
        # Larger samples reach k neighbours sooner, so later iterations process a shrinking prefix of the samples.
        pending_samples = np.flatnonzero(remaining.any(axis=0))
        if not len(pending_samples):
            break
        n_active = pending_samples[-1] + 1
        candidates = inverse_indices[:, start : start + RANKS_PER_STEP]
        remaining = np.ascontiguousarray(remaining[:, :n_active])
        selected = neighbour_membership[candidates.T, :n_active].astype(
            remaining.dtype, copy=False
        )
        for rank_mask in selected:
            np.minimum(rank_mask, remaining, out=rank_mask)
            remaining -= rank_mask
        weights = selected.transpose(1, 0, 2).astype(values.dtype, order="C")
        sums[:, :, :n_active] += values[candidates].transpose(0, 2, 1) @ weights
    is_valid = row_membership.astype(bool)
    is_valid[:, : remaining.shape[1]] &= remaining == 0
    return tuple(
        np.ascontiguousarray(matrix.T)
        for matrix in (sums, row_membership.astype(bool), is_valid)
    )
