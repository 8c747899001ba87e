"""Weighted source mixing by Sainte-Lague apportionment, using only DataFrame functions.

1. Each source gets a target word count: its weighted share of the corpus, capped by the repeat limit.
2. The mix is divided into fixed-size blocks of words, allocated to the highest quotients target / (1, 3, 5, ...).
3. Each source is hashed into shards in proportion to its document count, so a large source is spread over many tasks.
   Its blocks are divided among the shards as integer quotas.
4. Each shard concatenates its documents in a seeded order and samples its quota of consecutive blocks from a seeded
   start block, wrapping around as needed. At most two documents per shard are therefore partially sampled.

Texts are read once, to count their words. Sources, shards and documents are never collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.conditions import quoted
from plumbline.functions.design import complex_literal
from plumbline.functions.names import unique_column_name
from plumbline.llm.expressions import WORD, text_or_empty
from plumbline.operators.joins import adaptive_join
from plumbline.operators.ordering import sort_with_row_number
from plumbline.runtime import materialize, materialize_with_totals

MAX_SHARDS = 1 << 16


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` maps source names to weights, and unlisted sources get 0. If it is a sequence, the weights are cycled
    over the sources in code point order, with the null source last.
    """

    weights: Mapping[str, float] | Sequence[float]
    max_repeats: int = 3
    block_words: int = 16
    shard_documents: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or min(self.max_repeats, self.block_words, self.shard_documents) < 1
        ):
            raise ValueError(
                f"A recipe needs weights that are not negative and sizes of at least 1, unlike {self}"
            )

    def weight(self, source: Column, source_number: Column) -> Column:
        """Return the weight of a source. ``source_number`` is one-based."""
        if isinstance(self.weights, Mapping):
            weight_map = complex_literal(dict(self.weights), "map<string, double>")
            return F.coalesce(F.try_element_at(weight_map, source), F.lit(0.0))
        return F.get(
            complex_literal(list(self.weights), "array<double>"),
            ((source_number - 1) % len(self.weights)).cast("int"),
        )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the id, ``size``, ``source_size``, ``target``, ``taken`` and source of every row. Sizes are word counts.

    The mix is the same size as the corpus unless the repeat limit prevents it. ``taken`` includes repeats and is at
    most ``max_repeats`` times ``size``, so null or blank texts are never sampled. Null is treated as a regular source.
    Every row counts as a document, even if its id is null or duplicated. Tied quotients go to the earlier source, and
    the result is independent of input order and partitioning. Very long texts simply span more blocks.
    Other columns are ignored, and empty input yields an empty plan.
    """
    doc_id = F.col(quoted(id_col))
    text = F.expr(text_or_empty(text_col))
    size = F.regexp_count(text, F.lit(WORD)).cast("bigint")
    sort_key = F.xxhash64(F.lit(config.seed), doc_id, text)
    doc_sizes = materialize(
        docs.select(doc_id, quoted(source_col), size, sort_key).toDF(
            "id", "source", "size", "turn"
        )
    )
    sources = allocate_blocks(
        _compute_source_targets(doc_sizes, config), config.block_words
    )

    num_shards = F.least(
        F.ceil(F.col("documents") / config.shard_documents), F.lit(MAX_SHARDS)
    )
    sharded = adaptive_join(doc_sizes, sources, ["source"], null_safe=True).withColumn(
        "shard", F.pmod("turn", num_shards)
    )
    with_quotas = adaptive_join(sharded, _shard_quotas(sharded), ["number", "shard"])
    sampled_words = (
        F.when(F.col("size") > 0, _selected_word_count(config))
        .otherwise(0)
        .alias("taken")
    )
    columns = [
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        sampled_words,
        F.col("source").alias(source_col),
    ]
    shard_window = (
        Window.partitionBy("number", "shard")
        .orderBy("turn", "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_quotas.withColumn(
        "begin", F.sum("size").over(shard_window) - F.col("size")
    ).select(*columns)


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows of ``docs``, each replicated as many times as `plan_mix` samples it.

    Partially sampled documents are rounded to the nearest number of copies. Rows with the same id and source get the
    same number of copies. All columns are preserved, regardless of their names.
    """
    join_keys = [id_col, source_col]
    copies_col = unique_column_name("copies", docs)
    grouped_plan = plan_mix(docs, config, id_col, text_col, source_col).groupBy(
        *map(quoted, join_keys)
    )
    copy_counts = grouped_plan.agg(
        F.expr("int(round(try_divide(sum(taken), sum(size))))").alias(copies_col)
    )
    sampled = adaptive_join(
        docs, copy_counts.filter(F.col(copies_col) > 0), join_keys, null_safe=True
    )
    return sampled.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(copies_col)


def allocate_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add ``blocks`` using Sainte-Lague apportionment. Each source needs a ``target`` and a unique ``number``.

    Rounding the exact shares of a total reduced by half a block per source gives a lower bound on each allocation.
    Increasing the total by half a block per source gives an upper bound. Only the quotients between the bounds need
    to be ranked, at most two per source on average.
    """
    num_sources, total_words = sources.agg(
        F.count("*"), F.sum(F.col("target").cast("decimal(38, 12)"))
    ).first()
    if not total_words:
        return sources.withColumn("blocks", F.lit(0).cast("bigint"))
    total_blocks = round(round(total_words) / block_words)

    def round_share(num_blocks: float) -> Column:
        return F.floor(F.col("target") * max(num_blocks, 0) / float(total_words) + 0.5)

    bounds = {
        "sure": round_share(total_blocks - num_sources / 2 - 0.5),
        "most": round_share(total_blocks + num_sources / 2 + 0.5),
    }
    with_bounds, (num_allocated,) = materialize_with_totals(
        sources.withColumns(bounds), F.col("sure")
    )
    candidates = with_bounds.filter("most > sure").withColumn(
        "block", F.expr("explode(sequence(sure + 1, most))")
    )
    ranked = sort_with_row_number(
        candidates, [F.expr("target / (2 * block - 1)").desc(), "number"], "place"
    )
    extra_blocks = (
        ranked.filter(F.col("place") <= total_blocks - num_allocated)
        .groupBy("number")
        .agg(F.count("*").alias("won"))
    )
    return with_bounds.join(extra_blocks, "number", "left").selectExpr(
        *sources.columns, "sure + coalesce(won, 0) AS blocks"
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute one target per source, redistributing the excess by weight until no target exceeds its repeat limit."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    numbered = sort_with_row_number(
        totals, [F.col("source").asc_nulls_last()], "number"
    )
    weight = config.weight(F.col("source"), F.col("number"))
    limit = F.col("source_size") * config.max_repeats
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = limit <= words_per_weight * weight
        remaining_expr = F.sum("source_size") - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        num_capped, remaining_words, uncapped_weight = numbered.agg(
            F.count_if(is_capped), remaining_expr, F.sum(F.when(~is_capped, weight))
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return numbered.withColumn(
                "target", F.least(limit.cast("double"), words_per_weight * weight)
            )
        words_per_weight = remaining_words / uncapped_weight
        prev_num_capped = num_capped


def _shard_quotas(sharded: DataFrame) -> DataFrame:
    """Compute each shard's ``words`` and block ``quota``. Rounding cumulative sums keeps each source's total exact."""
    shards = sharded.groupBy("number", "shard", "source_size", "blocks").agg(
        F.sum("size").alias("words")
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("number").orderBy("shard")
    )

    def words_to_blocks(words: Column) -> Column:
        return F.floor(F.try_divide(words, "source_size") * F.col("blocks") + 0.5)

    quota = words_to_blocks(cumulative_words) - words_to_blocks(
        cumulative_words - F.col("words")
    )
    return shards.select("number", "shard", "words", quota.alias("quota"))


def _selected_word_count(config: MixConfig) -> Column:
    """Count a document's words that fall in its shard's selected blocks. ``begin`` is its offset within the shard."""
    shard_size = F.col("words")
    doc_size = F.col("size")
    first_block = F.pmod(
        F.xxhash64(F.lit(config.seed), "number", "shard"),
        F.ceil(shard_size / config.block_words),
    )
    start = first_block * config.block_words
    stop = start + F.least(
        F.col("quota") * config.block_words, shard_size * config.max_repeats
    )

    def count_words_before(position: Column) -> Column:
        full_passes = F.call_function("div", position, shard_size)
        return full_passes * doc_size + F.least(
            F.greatest(position % shard_size - F.col("begin"), F.lit(0)), doc_size
        )

    return count_words_before(stop) - count_words_before(start)
