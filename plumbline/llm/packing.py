"""Fixed-capacity sequence packing using the minimum bin slack heuristic.

For each bin, a bitset subset-sum table over the available lengths finds the combination with the least slack, which is
then removed. This depends only on the piece count per length, and a combination stays optimal for as long as it can be
repeated. The plan is therefore built from the length histogram, in time bounded by the capacity, and its quality does
not depend on the number of pieces. Spark then ranks the pieces of each length and looks up their slots.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.conditions import quoted
from plumbline.functions.design import complex_literal
from plumbline.operators.joins import adaptive_join
from plumbline.runtime import materialize, get_parallelism, create_small_df

BUCKETS_PER_TASK = 4
RUNS_SCHEMA = "bucket int, runs array<struct<first_rank bigint, first_sequence bigint, copies bigint, first_offset bigint>>"


class Run(NamedTuple):
    """Same-length pieces from ``first_rank`` on, assigned to consecutive sequences, ``copies`` each at a fixed offset."""

    first_rank: int
    first_sequence: int
    copies: int
    first_offset: int


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and its ``offset`` within that sequence. Pieces are contiguous.

    Every row is a separate piece, including duplicates, and the order of equal-length pieces is not guaranteed.
    Rows whose length is null, below 1 or above ``capacity`` are kept with a null ``sequence_id`` and ``offset``.
    Other columns are preserved regardless of their names, and empty input yields no sequences.
    """
    spark = pieces.sparkSession
    raw_length = F.col(quoted(length_col))
    length = (
        F.when(raw_length.between(1, capacity), raw_length)
        .otherwise(0)
        .cast("int")
        .alias("length")
    )
    with_ids = materialize(
        pieces.select(
            F.struct("*").alias("row"),
            length,
            F.monotonically_increasing_id().alias("id"),
        )
    )
    histogram = dict(with_ids.groupBy("length").count().collect())
    runs = _runs_by_length(
        plan_bins({size: count for size, count in histogram.items() if size}, capacity)
    )
    bucketed = _with_buckets(with_ids, histogram, capacity)
    bucket_runs = create_small_df(
        spark,
        _runs_by_bucket(bucketed.groupBy("bucket", "length").count().collect(), runs),
        RUNS_SCHEMA,
    )
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("id")) - 1
    ranked = adaptive_join(bucketed.withColumn("rank", rank), bucket_runs, ["bucket"])
    with_run = ranked.withColumn(
        "run", F.expr("try_element_at(filter(runs, run -> run.first_rank <= rank), -1)")
    )
    sequence_id = F.expr("run.first_sequence + (rank - run.first_rank) div run.copies")
    offset = F.expr("run.first_offset + (rank - run.first_rank) % run.copies * length")
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return with_run.select(
        *passthrough_cols, sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Aggregate packed pieces into one row per sequence: token ``ids``, ``documents`` and their start ``offsets``."""
    piece = F.struct("offset", F.col(quoted(id_col)).alias("document"), "ids")
    grouped = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return grouped.agg(F.sort_array(F.collect_list(piece)).alias("pieces")).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
        "pieces.document AS documents",
        "pieces.offset AS offsets",
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern, as piece counts per length, and the number of consecutive bins that use it."""
    available = Counter(histogram)
    lengths = sorted(+available)
    while lengths:
        pattern = find_min_slack_bin(lengths, available, capacity)
        num_bins = min(
            available[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            available[length] -= num_bins * copies
            if not available[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, num_bins


def find_min_slack_bin(
    lengths: list[int], available: Mapping[int, int], capacity: int
) -> Counter:
    """Return the packing pattern with the least slack. ``lengths`` must be sorted in ascending order.

    Ties are broken in favour of the longest pieces, which saves short pieces for filling later gaps.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = [
        1
    ]  # Bit s of entry i is set if pieces of the i shortest lengths can sum to s.
    for length in lengths:
        sums = reachable[-1]
        if (sums ^ capacity_mask).bit_length() <= length:
            break  # Every sum that this or a longer piece could add is already reachable.
        remaining_copies = min(available[length], capacity // length)
        step = 1
        while remaining_copies:
            sums |= sums << (step * length) & capacity_mask
            remaining_copies -= step
            step = min(2 * step, remaining_copies)
        reachable.append(sums)

    pattern = Counter()
    remaining_sum = reachable[-1].bit_length() - 1
    index = len(lengths)
    while remaining_sum:
        index = bisect_right(lengths, remaining_sum, hi=index) - 1
        length = lengths[index]
        reachable_by_shorter = reachable[min(index, len(reachable) - 1)]
        for copies in range(min(available[length], remaining_sum // length), 0, -1):
            if reachable_by_shorter >> (remaining_sum - copies * length) & 1:
                pattern[length] = copies
                remaining_sum -= copies * length
                break
    return pattern


def _runs_by_length(plan: Iterator[tuple[Counter, int]]) -> dict[int, list[Run]]:
    """Convert a packing plan into runs keyed by piece length."""
    runs = defaultdict(list)
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, num_bins in plan:
        offset = 0
        for length, copies in pattern.items():
            runs[length].append(
                Run(assigned_counts[length], sequence_id, copies, offset)
            )
            assigned_counts[length] += num_bins * copies
            offset += length * copies
        sequence_id += num_bins
    return runs


def _with_buckets(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add ``bucket``. Each bucket holds pieces of one length, and frequent lengths are salted across many buckets.

    There are at most ``capacity`` buckets plus `BUCKETS_PER_TASK` per task.
    """
    target_size = max(
        1.0,
        sum(histogram.values())
        / (BUCKETS_PER_TASK * get_parallelism(pieces.sparkSession)),
    )
    bucket_counts = [
        math.ceil(histogram.get(length, 0) / target_size)
        for length in range(capacity + 1)
    ]
    first_bucket, num_buckets = (
        F.get(complex_literal(values, "array<int>"), "length")
        for values in ([0, *accumulate(bucket_counts)], bucket_counts)
    )
    return pieces.withColumn(
        "bucket", (first_bucket + F.pmod(F.xxhash64("id"), num_buckets)).cast("int")
    )


def _runs_by_bucket(
    buckets: Iterable[tuple[int, int, int]], runs: Mapping[int, list[Run]]
) -> Iterator[tuple]:
    """For each (bucket, length, size), yield the bucket and the runs it overlaps, with bucket-relative ranks."""
    rank_offsets = Counter()
    get_first_rank = attrgetter("first_rank")
    for bucket, length, size in sorted(buckets):
        length_runs, start_rank = runs.get(length, []), rank_offsets[length]
        first, stop = (
            bisect_right(length_runs, rank, key=get_first_rank)
            for rank in (start_rank, start_rank + size - 1)
        )
        yield bucket, [
            run._replace(first_rank=run.first_rank - start_rank)
            for run in length_runs[first - 1 : stop]
        ]
        rank_offsets[length] += size
