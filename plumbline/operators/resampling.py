"""Draw hundreds of exact-size samples from one table without duplicating its rows per sample.

Sample i matches the output of `sample_with_key_expansion` for the i-th trial. Membership is stored as a bitmask with
one bit per sample, packed into 64-bit words, so 910 samples take 120 bytes per key.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.design import complex_literal
from plumbline.operators.sampling import SEED, sample_size_from_percent
from plumbline.runtime import arrow_schema, materialize, task_count

WORD_BITS = 64
# Digests are uniform, so a sample's hash cutoff should be within this many standard deviations of its expected value.
CUT_MARGIN = 4.75
# Precision of the cutoff bounds, in hex digits.
PREFIX_DIGITS = 12
# Number of digests computed and compared per generated method, which yields an 8-bit mask for each of the two cutoff
# bounds. A much higher value would make the method too large for the JIT compiler.
DIGESTS_PER_CHUNK = 8


class Trial(NamedTuple):
    """A sampling percentage and its repetition index."""

    pct: int
    rep: int


def trial_grid(
    percents: Iterable[int] = range(10, 101), repeats: int = 10
) -> list[Trial]:
    """Return a trial for every combination of percentage and repetition."""
    return [Trial(pct, rep) for pct in percents for rep in range(repeats)]


def draw_samples(
    df: DataFrame,
    n: int,
    id_col: str,
    key: str,
    trials: Sequence[Trial],
    seed: int = SEED,
) -> DataFrame:
    """Return one row per key, with a ``samples`` bitmask of the trials that select it. ``df`` must have ``n`` rows.

    Hashing every row for every trial dominates the cost, so it is done in one pass. Rows whose digest is well below a
    trial's expected cutoff are accepted immediately. Only the borderline rows, roughly ``sqrt(n)``, are ranked to fill
    the sample. If a cutoff falls outside the margin, the size check fails and sampling is retried with a wider margin.
    """
    sample_sizes = np.array(
        [sample_size_from_percent(trial.pct, n) for trial in trials]
    )
    salts = [f"{seed}:{trial.pct}:{trial.rep}:" for trial in trials]
    n_partitions = task_count(
        df.sparkSession, n * len(trials), fewest_rows=50_000, most_rows=100_000_000
    )
    ids_df = df.select(key, F.col(id_col).cast("string").alias("_id")).repartition(
        n_partitions, "_id"
    )
    margin = CUT_MARGIN
    while True:
        classified_df = materialize(
            _classify_draws(
                ids_df,
                salts,
                [_cutoff_bounds(size, n, margin) for size in sample_sizes],
            )
        )
        min_sizes, max_sizes = _count_draws(classified_df, len(trials))
        if ((min_sizes <= sample_sizes) & (sample_sizes <= max_sizes)).all():
            break
        if margin > n:
            raise ValueError(f"The table does not have the stated {n} rows")
        margin *= 2

    digest = F.md5(
        F.concat(F.get(complex_literal(salts, "array<string>"), "trial"), "_id")
    )
    selected_borderline_df = (
        classified_df.select(key, "_id", F.explode("close").alias("trial"))
        .repartition(n_partitions, "trial")
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("trial").orderBy(digest))
        )
        .filter(
            F.col("place")
            <= F.get(
                complex_literal((sample_sizes - min_sizes).tolist(), "array<bigint>"),
                "trial",
            )
        )
    )
    accepted_df = classified_df.filter("tally IS NULL").select(key, "sure")
    sampled_df = accepted_df.unionByName(
        selected_borderline_df.select(key, "trial"), allowMissingColumns=True
    )
    word_exprs = (
        f"bit_or(if(trial div {WORD_BITS} = {word}, shiftleft(1L, trial % {WORD_BITS}), sure[{word}]))"
        for word in range(_bitmask_word_count(len(trials)))
    )
    return sampled_df.groupBy(key).agg(
        F.expr(f"array({', '.join(word_exprs)}) AS samples")
    )


def _bitmask_word_count(n_trials: int) -> int:
    return math.ceil(n_trials / WORD_BITS)


def _cutoff_bounds(size: int, n: int, margin: float) -> list[str]:
    """Return hex prefixes expected to bound the ``size``-th smallest of ``n`` digests.

    The sentinel ``g`` sorts after every digest.
    """
    fraction = size / max(n, 1)
    half_width = (
        margin * (math.sqrt(fraction * (1 - fraction) / n) + 1 / n)
        if 0 < size < n
        else 0
    )
    bounds = (max(fraction - half_width, 0), fraction + half_width)
    return [
        "g" if bound >= 1 else f"{int(bound * 16**PREFIX_DIGITS):0{PREFIX_DIGITS}x}"
        for bound in bounds
    ]


def _classify_draws(
    rows: DataFrame, salts: list[str], bounds: Sequence[list[str]]
) -> DataFrame:
    """Add ``sure``, a bitmask of the trials that accept the row, and ``close``, the trials where it is borderline.

    Digests stay in the JVM; only two bits per trial are sent to Python. Each task appends a ``tally`` row with the
    per-trial counts of accepted and candidate (accepted or borderline) rows, to avoid unpacking the bits again later.
    """
    cutoffs = [
        {"salt": salt, "low": low, "high": high}
        for salt, (low, high) in zip(salts, bounds)
    ]
    cutoffs += [{"salt": "", "low": "", "high": ""}] * (
        -len(cutoffs) % DIGESTS_PER_CHUNK
    )
    chunks = [
        {name: [cutoff[name] for cutoff in chunk] for name in cutoffs[0]}
        for chunk in batched(cutoffs, DIGESTS_PER_CHUNK)
    ]
    output_ddl = f"{rows.schema.toNullable().toDDL()}, sure array<bigint>, close array<int>, tally array<bigint>"
    schema = arrow_schema(output_ddl)
    n_trials = len(salts)
    n_chunks = len(chunks)

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_trials), dtype=np.int64)
        for batch in _rebatch_to_multiple(batches, n_chunks):
            source_rows = batch.drop_columns("below").take(
                np.arange(0, batch.num_rows, n_chunks)
            )
            packed_flags = (
                batch["below"]
                .to_numpy()
                .astype("<u2")
                .view(np.uint8)
                .reshape(source_rows.num_rows, n_chunks, 2)
            )
            is_accepted, is_candidate = np.unpackbits(
                packed_flags.transpose(2, 0, 1),
                axis=2,
                count=n_trials,
                bitorder="little",
            )
            counts += np.count_nonzero(is_accepted, axis=0), np.count_nonzero(
                is_candidate, axis=0
            )
            bitmasks = np.pad(
                packed_flags[:, :, 0], ((0, 0), (0, -n_chunks % (WORD_BITS // 8)))
            )
            borderline_trials = [
                np.flatnonzero(row) for row in is_candidate > is_accepted
            ]
            yield pa.record_batch(
                [
                    *source_rows.columns,
                    list(bitmasks.view("<i8")),
                    borderline_trials,
                    [None] * source_rows.num_rows,
                ],
                schema=schema,
            )
        yield pa.RecordBatch.from_pylist([{"tally": counts.ravel()}], schema)

    indices = range(DIGESTS_PER_CHUNK)
    bound_fields = "low: array<string>, high: array<string>"
    chunks_literal = complex_literal(
        chunks, f"array<struct<salt: array<string>, {bound_fields}>>"
    )
    salted_df = rows.select(
        "*",
        F.inline(
            chunks_literal.cast(f"array<struct<salt: array<binary>, {bound_fields}>>")
        ),
    )
    hashed_df = salted_df.selectExpr(
        "*", *(f"md5(concat(salt[{i}], binary(_id))) AS digest{i}" for i in indices)
    )
    bit_exprs = (
        f"if(digest{i} < low[{i}], {0x101 << i}, if(digest{i} < high[{i}], {0x100 << i}, 0))"
        for i in indices
    )
    return hashed_df.select(
        *rows.columns, F.expr(" | ".join(bit_exprs)).alias("below")
    ).mapInArrow(classify_batches, output_ddl)


def _rebatch_to_multiple(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches whose length is a multiple of ``size``."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        aligned_length = batch.num_rows - batch.num_rows % size
        remainder = [batch.slice(aligned_length)]
        if aligned_length:
            yield batch.slice(0, aligned_length)


def _count_draws(classified_df: DataFrame, n_trials: int) -> np.ndarray:
    """Return the per-trial counts of accepted rows and of candidate (accepted or borderline) rows."""
    totals = dict(
        classified_df.selectExpr("posexplode(tally)")
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    return np.array(
        [totals.get(position, 0) for position in range(2 * n_trials)]
    ).reshape(2, -1)


def explode_samples(df: DataFrame) -> DataFrame:
    """Explode each row into one row per sample that contains it, with the sample index as ``trial`` for aggregation."""
    return (
        df.selectExpr("*", "posexplode(samples) AS (word, bits)")
        .withColumn("bit", F.expr(f"explode(sequence(0, {WORD_BITS - 1}))"))
        .filter("getbit(bits, bit) = 1")
        .withColumn("trial", F.expr(f"word * {WORD_BITS} + bit"))
        .drop("samples", "word", "bits", "bit")
    )


def packed_membership(samples: pa.ChunkedArray) -> np.ndarray:
    """Convert ``samples`` to a byte matrix on the executor, with eight trials per byte in little-endian bit order."""
    return (
        samples.combine_chunks()
        .flatten()
        .to_numpy()
        .astype("<i8")
        .reshape(len(samples), -1)
        .view(np.uint8)
    )
