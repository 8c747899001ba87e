"""Deterministic shuffling, train/test splitting and exact-size sampling.

The shuffled order is defined by the MD5 of a seed and each row's unique ID, so results are independent of input order
and partitioning. The first m rows are those whose digest is at most the m-th smallest digest, the hash cutoff. The
cutoff is found by counting digest prefixes, so a split is just a filter and needs no sort or exchange of the rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.design import complex_literal
from plumbline.operators.joins import adaptive_join
from plumbline.operators.keys import semi_join_keys, split_by_group_size
from plumbline.operators.ordering import add_row_number_by_bucket
from plumbline.runtime import materialize_with_totals, get_parallelism

SEED = 42
TRAIN_PERCENT = 75

DIGEST_DIGITS = 32
# Each counting pass extends the prefix by this many hex digits, until at most SORTED_DIGESTS candidates remain.
PASS_DIGITS = 3
SORTED_DIGESTS = 100_000


def shuffle_digest(id_col: str, *seeds: int | Column) -> Column:
    """Return the hex MD5 digest of ``'<seed>:...:<id>'``."""
    return F.md5(F.concat_ws(":", *(F.lit(seed) for seed in seeds), id_col))


def sample_size_from_percent(percent: float, n: int) -> int:
    """Return ``percent`` of ``n`` as a row count. The floating-point product is truncated, so 29% of 100 is 28."""
    _check_percent(percent)
    return int(percent / 100 * n)


def _check_percent(percent: float) -> None:
    if not 0 <= percent <= 100:
        raise ValueError(f"A percentage must lie between 0 and 100, not {percent}")


def with_shuffle_rank(
    df: DataFrame, id_col: str, output_col: str, seed: int = SEED
) -> DataFrame:
    """Add each row's 1-based rank in the shuffled order."""
    # Digest prefixes give evenly sized buckets: at least 256 per task, capped at about a million in total.
    prefix_len = min(5, 2 + math.ceil(math.log(get_parallelism(df.sparkSession), 16)))
    bucket = F.expr(f"int(conv(left(_digest, {prefix_len}), 16, 10))")
    hashed_df = df.withColumn("_digest", shuffle_digest(id_col, seed))
    return add_row_number_by_bucket(
        hashed_df, bucket, ["_digest", id_col], output_col
    ).drop("_digest")


def get_hash_cutoff(df: DataFrame, digest: Column, percent: float) -> str:
    """Return the largest digest in the first ``percent`` of rows, or an empty string if no rows are selected."""
    _check_percent(percent)
    if percent in (0, 100):
        return "f" * DIGEST_DIGITS if percent else ""
    digests_df = df.select(digest.alias("digest"))
    prefix_len = 0
    rank = None
    while prefix_len < DIGEST_DIGITS:
        prefix_len += PASS_DIGITS
        counts = (
            digests_df.groupBy(F.expr(f"left(digest, {prefix_len}) AS prefix"))
            .count()
            .toArrow()
            .sort_by("prefix")
        )
        bucket_sizes = counts["count"].to_numpy()
        rank = rank or sample_size_from_percent(percent, int(bucket_sizes.sum()))
        if rank == 0:
            return ""
        bucket = bucket_sizes.cumsum().searchsorted(rank)
        rank -= int(bucket_sizes[:bucket].sum())
        digests_df = df.select(digest.alias("digest")).filter(
            f"startswith(digest, '{counts['prefix'][bucket]}')"
        )
        if bucket_sizes[bucket] <= SORTED_DIGESTS:
            break
    return digests_df.orderBy("digest").take(rank)[-1]["digest"]


def get_hash_cutoffs_by_group(
    df: DataFrame, digest: Column, percents: Sequence[float], keys: Sequence[str]
) -> DataFrame:
    """Compute hash cutoffs as `get_hash_cutoff` does, for any number of groups.

    Returns one row per group and ``percent``, with the cutoff in ``cut``. Combinations that select no rows are omitted.
    """
    for percent in percents:
        _check_percent(percent)
    digests_df = df.select(*keys, digest.alias("cut"))
    percent_window = Window.partitionBy(*keys, "percent")

    def get_bucket_digests(buckets_df: DataFrame, prefix_len: int) -> DataFrame:
        targets_df = buckets_df.groupBy(*keys, "_prefix").agg(
            F.expr("collect_list(struct(percent, _rank)) AS _wanted")
        )
        prefixed_df = digests_df.withColumn(
            "_prefix", F.substring("cut", 1, prefix_len)
        )
        return adaptive_join(
            prefixed_df, targets_df, [*keys, "_prefix"], null_safe=True
        ).select(*keys, "cut", F.inline("_wanted"))

    def count_prefixes(
        candidates_df: DataFrame, prefix_len: int, *extra_keys: str
    ) -> DataFrame:
        prefix = F.substring("cut", 1, prefix_len).alias("_prefix")
        return candidates_df.groupBy(*keys, *extra_keys, prefix).agg(
            F.count("*").alias("_size")
        )

    # The first pass is shared by all percentages of a group; later passes refine each percentage's target bucket.
    prefix_len, group_window = PASS_DIGITS, Window.partitionBy(*keys)
    counts_df = (
        count_prefixes(digests_df, prefix_len)
        .withColumns(
            {
                "_n": F.sum("_size").over(group_window),
                "_through": F.sum("_size").over(group_window.orderBy("_prefix")),
            }
        )
        .withColumn(
            "percent", F.explode(complex_literal(list(percents), "array<double>"))
        )
        .withColumn("_rank", F.expr("floor(percent / 100D * _n)"))
    )
    while True:
        buckets_df = counts_df.withColumn(
            "_rank", F.expr("_rank - (_through - _size)")
        ).filter("_rank BETWEEN 1 AND _size")
        buckets_df, (n_oversized,) = materialize_with_totals(
            buckets_df, F.col("_size") > SORTED_DIGESTS
        )
        if not n_oversized or prefix_len >= DIGEST_DIGITS:
            break
        counts_df = count_prefixes(
            get_bucket_digests(buckets_df, prefix_len),
            prefix_len + PASS_DIGITS,
            "percent",
            "_rank",
        )
        counts_df = counts_df.withColumn(
            "_through", F.sum("_size").over(percent_window.orderBy("_prefix"))
        )
        prefix_len += PASS_DIGITS
    ranked_df = get_bucket_digests(buckets_df, prefix_len).withColumn(
        "_place", F.row_number().over(percent_window.orderBy("cut"))
    )
    return ranked_df.filter("_place = _rank").select(*keys, "percent", "cut")


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test")


def split(
    df: DataFrame,
    id_col: str,
    percent: float = TRAIN_PERCENT,
    seed: int = SEED,
    always_train: Column | None = None,
) -> DataFrame:
    """Add a ``side`` column: ``train`` for the first ``percent`` of the shuffled rows and ``test`` for the rest.

    Rows where ``always_train`` is true are assigned to the training set and excluded from the percentage calculation.
    """
    digest = shuffle_digest(id_col, seed)
    force_train = (
        F.lit(False) if always_train is None else always_train.eqNullSafe(True)
    )
    return df.withColumn(
        "side",
        _split_label(
            force_train
            | (digest <= get_hash_cutoff(df.filter(~force_train), digest, percent))
        ),
    )


def split_within_groups(
    df: DataFrame,
    id_col: str,
    keys: Sequence[str],
    percent: float = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side`` as `split` does, stratified by ``keys``. Groups that fit in one task are sorted directly."""
    _check_percent(percent)
    digest = shuffle_digest(id_col, seed)
    group_window = Window.partitionBy(*keys).orderBy("_digest")
    small_groups_df, large_groups_df = split_by_group_size(df, keys, SORTED_DIGESTS)
    group_size = F.count("*").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_train = F.row_number().over(group_window) <= F.floor(percent / 100 * group_size)
    small_split_df = (
        small_groups_df.withColumn("_digest", digest)
        .withColumn("side", _split_label(is_train))
        .drop("_digest")
    )
    if large_groups_df is None:
        return small_split_df
    cutoffs_df = get_hash_cutoffs_by_group(
        large_groups_df, digest, [percent], keys
    ).select(*keys, F.col("cut").alias("_cut"))
    large_split_df = adaptive_join(
        large_groups_df, cutoffs_df, keys, "left", null_safe=True
    ).withColumn("side", _split_label(digest <= F.col("_cut")))
    return small_split_df.unionByName(large_split_df.drop("_cut"))


def split_by_hash(
    df: DataFrame, id_col: str, percent: float = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``side`` by hashing each row's ID. Split sizes are approximate, but assignments are stable as data grows."""
    _check_percent(percent)
    return df.withColumn(
        "side",
        _split_label(
            F.pmod(F.xxhash64(F.lit(seed), id_col), 1_000_000) < percent * 10_000
        ),
    )


def sample_with_key_expansion(
    df: DataFrame,
    id_col: str,
    key: str,
    percent: int,
    repeat: int = 0,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``percent`` of the rows, then include all other rows that share a sampled key.

    The ``drawn`` column flags the rows that were sampled directly.
    """
    digest = shuffle_digest(id_col, seed, percent, repeat)
    flagged_df = df.withColumn("drawn", digest <= get_hash_cutoff(df, digest, percent))
    return semi_join_keys(flagged_df, flagged_df.filter("drawn"), key)
