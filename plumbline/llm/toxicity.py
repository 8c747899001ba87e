"""Toxicity scoring with two Kneser-Ney language models, one trained on toxic texts and one on ordinary texts.

Each class has a bigram model with absolute discounting. It backs off to the class's unigram model, which backs off to
a unigram model of both classes' pooled counts. All counts are continuation counts: an n-gram is counted once per
distinct preceding word, so duplicate texts add no weight.

Discounted per-class counts are kept for every word and every repeated bigram in the toxic texts. An n-gram's log
probability interpolates between those and the backoff, weighted by the posterior probability that it is a toxicity
marker. A text's margin is the difference of its two per-word log-likelihoods. Platt scaling maps it to a probability.

All labelled texts are counted. Their distinct trigrams are shuffled once as packed arrays, partitioned by their last
two words to avoid skew from frequent words. Words are represented by 32-bit hashes, and preceding words by 15 bits.
Bigrams are split across several passes over the texts, so only part of the shuffle data is on disk at any time.

A log probability is the sum of three terms: the unigram term, the context's backoff weight and a bigram correction.
The most frequent terms are sent to every task, up to the broadcast limit. The rest stay in an overflow table that is
joined to the texts. The join shuffles packed records: each block of texts sends one batch of lookups per shard and
receives one sum per text.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.names import unique_column_name
from plumbline.llm.expressions import text_or_empty
from plumbline.llm.records import (
    partition_records,
    pack_records,
    build_records,
    unpack_records,
)
from plumbline.llm.training import (
    fit_logistic,
    join_texts_with_labels,
    logistic_column,
    clean_labels,
)
from plumbline.llm.words import (
    Tokens,
    apply_text_udf,
    portions,
    splitmix64,
    split_words,
)
from plumbline.operators.joins import (
    adaptive_join,
    broadcast_limit,
    materialize_with_size,
)
from plumbline.runtime import (
    MAX_TASKS,
    to_arrow_batch,
    arrow_schema,
    materialize,
    materialize_with_totals,
    releasing_shuffles,
    task_count,
)

WORD = re.compile(r"\w+")
DISCOUNT = 0.75
# The Bayes factor compares two hypotheses for an n-gram: it is class-neutral, or its toxic odds are LIFT times higher.
LIFT = 100.0
BUCKET_TEXT_BYTES = 8 << 20
COUNTING_PASSES = 2
TERMS_PER_SHARD = 1 << 19
MARGIN_LIMIT = 2.0
MARGIN_DIGITS = 3
SLOPE_PENALTY = 1e-5

CLASSES = ("ordinary", "toxic")
TRIGRAM_BLOCK_SCHEMA = "bucket int, pairs array<bigint>, marks array<smallint>"
# Per class: an n-gram's continuation count and, for a word, the total count and number of distinct bigrams it starts.
COUNT_COLUMNS = [
    f"{label}_{metric}"
    for metric in ("count", "opened", "followers")
    for label in CLASSES
]
NGRAM_COUNTS_SCHEMA = "context bigint, word bigint, " + ", ".join(
    f"{name} bigint" for name in COUNT_COLUMNS
)
LIKELIHOOD_SCHEMA = "ordinary double, toxic double"
# Term kinds: unigram terms, bigram corrections and backoff weights.
WORDS, PAIRS, BACKOFFS = range(3)
# Record layouts for the overflow join. ``text`` is a text's index in its block; a subtotal sums the broadcast terms.
TERM_DTYPE = np.dtype([("key", "<i8"), ("kind", "u1"), ("logs", "<f8", 2)])
LOOKUP_DTYPE = np.dtype(
    [("key", "<i8"), ("kind", "u1"), ("text", "<u4"), ("times", "<u4")]
)
LOOKUP_RESULT_DTYPE = np.dtype([("text", "<u4"), ("logs", "<f8", 2)])
SUBTOTAL_DTYPE = np.dtype([("digest", "V16"), ("length", "<i8"), ("logs", "<f8", 2)])
SHARD_BATCH_SCHEMA = "block bigint, shard int, records binary"
# The position of a term's second bit in its Bloom filter cell is its key modulo this prime.
BLOOM_SECOND_BIT_MODULUS = 61
TERM_BYTES = 24
# Probabilities are summed as integer multiples of 1 / FIXED_POINT_SCALE, so the result is independent of row order.
FIXED_POINT_SCALE = 2.0**60


class NgramTotals(NamedTuple):
    """Total unigram counts, distinct word counts, and the total toxic bigram count."""

    ordinary: int
    toxic: int
    ordinary_types: int
    toxic_types: int
    types: int
    toxic_pairs: int


class LogTable(NamedTuple):
    """A lookup table from sorted keys to per-class log values. An extra last row is the default for missing keys."""

    keys: np.ndarray
    logs: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, using the default row for missing keys."""
        indices = np.searchsorted(self.keys, keys)
        size = len(self.keys)
        return (
            np.where(self.keys.take(indices, mode="clip") == keys, indices, size)
            if size
            else indices
        )

    def at(self, keys: np.ndarray) -> np.ndarray:
        """Return the per-class log values for each key."""
        return self.logs[self.find(keys)]


class OverflowTerms(NamedTuple):
    """The terms that exceed the broadcast limit, a Bloom filter to skip unnecessary lookups, and the shard count."""

    terms: DataFrame
    bloom: np.ndarray
    shards: int


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models in backoff form, and the linear calibration that maps a margin to log odds."""

    words: LogTable
    pairs: LogTable
    backoffs: LogTable
    intercept: float = 0.0
    slope: float = 1.0
    overflow: OverflowTerms | None = None

    def log_probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each word's log probability given its context, with one column per class (ordinary, toxic)."""
        self._require_no_overflow()
        log_probs = self.words.at(words)
        backoff_rows = self.backoffs.find(contexts)
        matched = np.flatnonzero(backoff_rows < len(self.backoffs.keys))
        corrections = self.pairs.at(_bigram_keys(contexts[matched], words[matched]))
        log_probs[matched] += self.backoffs.logs[backoff_rows[matched]] + corrections
        return log_probs

    def likelihoods(self, text_col: str = "text") -> Column:
        """Return the ``ordinary`` and ``toxic`` per-word log-likelihoods. Both are null for a text without words."""
        self._require_no_overflow()

        def compute_likelihoods(texts: pa.Array) -> pa.Array:
            lengths, *sums = self._sums(hash_words(texts), len(texts))
            fields = [
                pa.array(total / np.maximum(lengths, 1), mask=lengths == 0)
                for total in sums
            ]
            return pa.StructArray.from_arrays(fields, CLASSES)

        return apply_text_udf(compute_likelihoods, text_col, LIKELIHOOD_SCHEMA)

    def with_likelihoods(
        self, docs: DataFrame, output_col: str, text_col: str = "text"
    ) -> DataFrame:
        """Add the `likelihoods` as the new column ``output_col``, for a model of any size.

        If ``overflow`` is set, ``docs`` is read twice, so materialize it first if it is expensive or nondeterministic.
        """
        if self.overflow is None:
            return docs.withColumn(output_col, self.likelihoods(text_col))
        text = F.expr(text_or_empty(text_col))
        join_key = unique_column_name(f"{output_col}_digest", docs)
        digest = F.unhex(F.md5(text))
        terms_df, bloom, num_shards = self.overflow
        with releasing_shuffles(docs.sparkSession):
            texts_df = docs.select(digest.alias("digest"), text.alias("text"))
            blocks_df = replace(self, overflow=None)._lookups(
                texts_df, bloom, num_shards
            )
            # Materialize so that block ids and text indices stay stable if a downstream task is retried.
            blocks_df = materialize(
                blocks_df.withColumn("block", F.monotonically_increasing_id())
            )
            results_df = _lookup_sharded_terms(
                blocks_df.select("block", F.inline("lookups")), terms_df, num_shards
            )
            means_df = _mean_log_likelihoods(
                blocks_df.selectExpr(
                    "block", "-1 AS shard", "subtotals AS records"
                ).union(results_df)
            )
            means_by_digest = materialize_with_size(
                means_df.select(
                    F.col("digest").alias(join_key),
                    F.struct(*CLASSES).alias(output_col),
                )
            )
        return adaptive_join(
            docs.withColumn(join_key, digest), means_by_digest, [join_key], "left"
        ).drop(join_key)

    def score(self, likelihoods: Column) -> Column:
        """Return the probability that a text with these `likelihoods` is toxic. A text without words scores 0."""
        margin = likelihoods["toxic"] - likelihoods["ordinary"]
        return F.coalesce(
            logistic_column(self.intercept + self.slope * margin), F.lit(0.0)
        )

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score``, ``toxic_log_likelihood`` and ``ordinary_log_likelihood``.

        A row's score depends only on its full text, so identical texts score the same. A null or empty text scores 0.
        No shuffle is needed unless the model exceeds the broadcast limit.
        """
        temp_col = unique_column_name("likelihoods", docs)
        likelihoods = F.col(temp_col)
        likelihood_cols = {
            f"{label}_log_likelihood": likelihoods[label]
            for label in ("toxic", "ordinary")
        }
        likelihoods_df = self.with_likelihoods(docs, temp_col, text_col)
        return likelihoods_df.withColumns(
            {"score": self.score(likelihoods), **likelihood_cols}
        ).drop(temp_col)

    def _require_no_overflow(self) -> None:
        if self.overflow is not None:
            raise ValueError(
                "This model is over the broadcast limit: use with_likelihoods or transform"
            )

    def _sums(self, tokens: Tokens, num_texts: int) -> list[np.ndarray]:
        """Return each text's word count and its total log probability under each class."""
        log_probs = self.log_probabilities(tokens.before(1), tokens.values)
        return [
            np.bincount(tokens.owners, weights, num_texts)
            for weights in (None, *log_probs.T)
        ]

    def _lookups(
        self, texts_df: DataFrame, bloom: np.ndarray, num_shards: int
    ) -> DataFrame:
        """Return each text block's ``subtotals`` and per-shard ``lookups`` of non-broadcast terms passing ``bloom``."""
        schema_ddl = (
            "subtotals binary, lookups array<struct<shard int, records binary>>"
        )
        schema = arrow_schema(schema_ddl)

        def build_lookups(
            kind: int,
            broadcast_table: LogTable,
            hashes: np.ndarray,
            text_indices: np.ndarray,
        ) -> np.ndarray:
            candidates = _probe_bloom_filter(bloom, kind, hashes.astype(np.int64))
            candidates = candidates[
                broadcast_table.find(hashes[candidates]) == len(broadcast_table.keys)
            ]
            unique_keys, key_indices = np.unique(
                hashes[candidates].astype(np.int64), return_inverse=True
            )
            key_text_pairs, counts = np.unique(
                key_indices << 32 | text_indices[candidates], return_counts=True
            )
            return build_records(
                LOOKUP_DTYPE,
                unique_keys[key_text_pairs >> 32],
                kind,
                key_text_pairs.astype(np.uint32),
                counts,
            )

        def process_block(block: pa.RecordBatch) -> tuple:
            tokens = hash_words(block["text"])
            lengths, *sums = self._sums(tokens, len(block))
            subtotals = build_records(
                SUBTOTAL_DTYPE,
                block["digest"].to_pylist(),
                lengths,
                np.column_stack(sums),
            )
            contexts = tokens.before(1)
            word_lookups = build_lookups(WORDS, self.words, *tokens)
            bigram_lookups = build_lookups(
                PAIRS, self.pairs, _bigram_keys(contexts, tokens.values), tokens.owners
            )
            lookups = np.concatenate(
                [
                    word_lookups,
                    bigram_lookups,
                    build_lookups(BACKOFFS, self.backoffs, contexts, tokens.owners),
                ]
            )
            return pack_records(subtotals), _partition_by_shard(lookups, num_shards)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for batch_slice in portions(batch["text"]):
                    yield to_arrow_batch([process_block(batch[batch_slice])], schema)
                    pa.default_memory_pool().release_unused()

        return texts_df.mapInArrow(process_batches, schema_ddl)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    min_evidence: float = 5.0,
    expected_markers: int = 150,
) -> ToxicityModel:
    """Train both language models on the full text of every document labelled in ``labels``.

    An n-gram's class counts get half weight once its log Bayes factor reaches ``min_evidence`` and offsets the prior
    odds, which are ``expected_markers`` to the number of distinct words. No n-grams are pruned to limit model size,
    and both models' probabilities sum to 1.

    Documents without an id or a label are ignored, and duplicates add no counts. Unless both classes have labelled
    texts (empty input has none), all texts get the same score, which is below 0.5 unless all labelled texts are toxic.
    """
    with releasing_shuffles(docs.sparkSession):
        examples = join_texts_with_labels(
            docs, clean_labels(labels, id_col, label_col), id_col, text_col
        ).drop("id")
        ordinary, toxic = (
            F.when(F.col("context").isNull(), F.col(name)) for name in COUNT_COLUMNS[:2]
        )
        sum_exprs = [
            ordinary,
            toxic,
            ordinary > 0,
            toxic > 0,
            ordinary + toxic > 0,
            F.col("toxic_opened"),
        ]
        counts_df, sums = materialize_with_totals(count_ngrams(examples), *sum_exprs)
        totals = NgramTotals(*sums)
        evidence_threshold = max(
            min_evidence, math.log1p(totals.types / expected_markers)
        )
        terms_df, unseen_log_probs = _smooth(
            counts_df.withColumn(
                "weight", _marker_probability(totals, evidence_threshold)
            ),
            totals,
        )
        return _calibrate(_build_toxicity_model(terms_df, unseen_log_probs), examples)


def hash_words(texts: pa.Array) -> Tokens:
    """Split texts into lowercase tokens of word characters and return their CRC32 hashes."""
    words = split_words(texts)
    hashes = [
        [zlib.crc32(token.encode()) for token in WORD.findall(word.lower())]
        for word in words.spellings()
    ]
    return words.expand(pa.array(hashes, pa.list_(pa.uint32())))


def count_ngrams(examples: DataFrame) -> DataFrame:
    """Compute `COUNT_COLUMNS` for every word (with a null ``context``) and every bigram repeated in toxic texts."""
    spark = examples.sparkSession
    text_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    required_buckets = max(1, math.ceil(text_bytes / BUCKET_TEXT_BYTES))
    num_passes = min(required_buckets, COUNTING_PASSES)
    num_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(required_buckets / num_passes)
    )
    if num_passes == 1:
        return _count_pass(examples, num_buckets, 0, num_passes)
    with releasing_shuffles(spark):
        partial_dfs = [
            materialize(_count_pass(examples, num_buckets, pass_index, num_passes))
            for pass_index in range(num_passes)
        ]
    return _sum_partial_counts(reduce(DataFrame.union, partial_dfs))


def _count_pass(
    examples: DataFrame, num_buckets: int, pass_index: int, num_passes: int
) -> DataFrame:
    """Compute partial `count_ngrams` results for the bigrams assigned to pass ``pass_index``."""
    block_schema = arrow_schema(TRIGRAM_BLOCK_SCHEMA)
    counts_schema = arrow_schema(NGRAM_COUNTS_SCHEMA)

    def partition_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in portions(batch["text"]):
                yield pa.record_batch(
                    _trigram_blocks(
                        batch[batch_slice], num_buckets, pass_index, num_passes
                    ),
                    schema=block_schema,
                )

    def count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            _continuation_counts(*_merge_trigram_blocks(batches)), schema=counts_schema
        )

    blocks_df = examples.mapInArrow(
        partition_trigrams, TRIGRAM_BLOCK_SCHEMA
    ).repartitionById(min(num_buckets, MAX_TASKS), "bucket")
    return _sum_partial_counts(
        blocks_df.groupBy("bucket").applyInArrow(count_bucket, NGRAM_COUNTS_SCHEMA)
    )


def _sum_partial_counts(partial_df: DataFrame) -> DataFrame:
    return partial_df.groupBy("context", "word").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )


def _bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return contexts.astype(np.uint64) << 32 | words.astype(np.uint64)


def _deduplicate_trigrams(
    bigrams: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys, key_indices = np.unique(bigrams, return_inverse=True)
    trigrams = np.sort(key_indices << 16 | tags)
    trigrams = trigrams[np.diff(trigrams, prepend=-1) > 0]
    return keys[trigrams >> 16], trigrams.astype(np.uint16)


def _trigram_blocks(
    examples: pa.RecordBatch, num_buckets: int, pass_index: int, num_passes: int
) -> list:
    """Group distinct trigrams by bucket, each encoded as its last bigram and a tag (first word, then class bit)."""
    tokens = hash_words(examples["text"])
    is_toxic = examples["label"].to_numpy(zero_copy_only=False)[tokens.owners]
    tags = (tokens.before(2) << 1 | is_toxic).astype(np.uint16)
    bigrams = _bigram_keys(tokens.before(1), tokens.values)
    in_pass = splitmix64(bigrams) // num_buckets % num_passes == pass_index
    bigrams, tags = _deduplicate_trigrams(bigrams[in_pass], tags[in_pass])
    bucket_ids = (splitmix64(bigrams) % num_buckets).astype(np.int32)
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    offsets = np.append(starts, len(order))
    signed_arrays = (bigrams.view(np.int64), tags.view(np.int16))
    return [
        nonempty_buckets,
        *(pa.ListArray.from_arrays(offsets, values[order]) for values in signed_arrays),
    ]


def _merge_trigram_blocks(
    blocks: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's distinct trigrams, deduplicating whenever buffered trigrams outnumber those already merged."""
    parts, num_buffered = [], 0
    for batch in blocks:
        bigrams, tags = (
            batch[name].flatten().to_numpy() for name in ("pairs", "marks")
        )
        parts.append((bigrams.view(np.uint64), tags.view(np.uint16)))
        num_buffered += len(bigrams)
        if num_buffered > len(parts[0][0]):
            parts = [_deduplicate_trigrams(*map(np.concatenate, zip(*parts)))]
            num_buffered = 0
    return _deduplicate_trigrams(*map(np.concatenate, zip(*parts)))


def _continuation_counts(bigrams: np.ndarray, tags: np.ndarray) -> list:
    """Compute partial `count_ngrams` columns from the distinct trigrams of one bucket."""
    keys, indices = np.unique(bigrams, return_inverse=True)
    counts = np.bincount(2 * indices + (tags & 1), minlength=2 * len(keys)).reshape(
        -1, 2
    )
    contexts = (keys >> 32).astype(np.uint32)
    words = keys.astype(np.uint32)
    vocabulary, indices = np.unique(
        np.concatenate([contexts, words]), return_inverse=True
    )
    context_indices, word_indices = indices.reshape(2, -1)
    word_counts = [
        np.bincount(group_indices, weights, len(vocabulary)).astype(np.int64)
        for group_indices, class_weights in (
            (word_indices, counts > 0),
            (context_indices, counts),
            (context_indices, counts > 0),
        )
        for weights in class_weights.T
    ]
    is_repeated = counts[:, 1] > 1
    bigram_counts = np.pad(counts[is_repeated], ((0, 0), (0, len(COUNT_COLUMNS) - 2))).T
    context = pa.concat_arrays(
        [
            pa.nulls(len(vocabulary), pa.int64()),
            pa.array(contexts[is_repeated], pa.int64()),
        ]
    )
    return [
        context,
        np.append(vocabulary, words[is_repeated]).astype(np.int64),
        *map(np.append, word_counts, bigram_counts),
    ]


def _marker_probability(totals: NgramTotals, evidence_threshold: float) -> Column:
    """Return the posterior probability that an n-gram is a toxicity marker. It is 0.5 at ``evidence_threshold``."""
    toxic_count = F.col("toxic_count")
    odds = (totals.toxic + 1) / (totals.ordinary + 1)
    evidence = toxic_count * math.log(LIFT) - (
        toxic_count + F.col("ordinary_count")
    ) * math.log((1 + LIFT * odds) / (1 + odds))
    return F.when(
        toxic_count > 0, logistic_column(evidence - evidence_threshold)
    ).otherwise(0.0)


def _discounted_probability(
    count: Column, total: Column, num_types: Column, lower_order_prob: Column
) -> Column:
    """Apply absolute discounting, redistributing mass from the ``num_types`` seen n-grams by ``lower_order_prob``."""
    discounted_count = F.greatest(count - DISCOUNT, F.lit(0.0))
    return F.when(
        total > 0, (discounted_count + DISCOUNT * num_types * lower_order_prob) / total
    ).otherwise(lower_order_prob)


def _with_mixture(
    ngrams_df: DataFrame, label: str, total: Column, num_types: Column
) -> DataFrame:
    """Add a class's discounted probability (``own``) and its mixture weight (``share``).

    The weight is chosen so that the linear mixture of ``own`` and ``lower`` equals their weighted geometric mean.
    """
    discounted_prob = _discounted_probability(
        F.col(f"{label}_count"), total, num_types, F.col(f"{label}_lower")
    )
    log_ratio = f"ln({label}_own / {label}_lower)"
    mixture_weight = F.expr(
        f"coalesce(try_divide(expm1(weight * {log_ratio}), expm1({log_ratio})), weight)"
    )
    return ngrams_df.withColumn(f"{label}_own", discounted_prob).withColumn(
        f"{label}_share", mixture_weight
    )


def _backoff_weight(label: str) -> Column:
    """Return an aggregate expression for the backoff weight that makes a class's probabilities sum to 1."""

    def remaining_mass(component: str) -> Column:
        fixed_point_sum = F.sum(
            (
                F.col(f"{label}_share")
                * F.col(f"{label}_{component}")
                * FIXED_POINT_SCALE
            ).cast("bigint")
        )
        return 1 - F.coalesce(fixed_point_sum, F.lit(0)) / FIXED_POINT_SCALE

    return (remaining_mass("own") / remaining_mass("lower")).alias(f"{label}_backoff")


def _mixture_probability(label: str) -> Column:
    return F.expr(
        f"{label}_share * {label}_own + (1 - {label}_share) * {label}_backoff * {label}_lower"
    )


def _smooth(counts_df: DataFrame, totals: NgramTotals) -> tuple[DataFrame, np.ndarray]:
    """Return both models' terms and the log probabilities of an unseen word. Word terms are relative to the latter."""
    total = totals.ordinary + totals.toxic
    pooled_count = F.col("ordinary_count") + F.col("toxic_count")
    uniform_prob = 1 / (
        totals.types + 2
    )  # Seen words, plus the start-of-text and unknown-word tokens.
    pooled_prob = _discounted_probability(
        pooled_count, F.lit(total), F.lit(totals.types), F.lit(uniform_prob)
    )
    words_df = counts_df.filter("context IS NULL").withColumns(
        {f"{label}_lower": pooled_prob for label in CLASSES}
    )
    words_df = _with_mixture(
        words_df, "ordinary", F.lit(totals.ordinary), F.lit(totals.ordinary_types)
    )
    words_df = _with_mixture(
        words_df, "toxic", F.lit(totals.toxic), F.lit(totals.toxic_types)
    )
    unigram_backoffs = words_df.agg(*map(_backoff_weight, CLASSES)).first()
    words_df = words_df.withColumns(
        {name: F.lit(backoff) for name, backoff in unigram_backoffs.asDict().items()}
    )
    unseen_probs = [
        backoff * (DISCOUNT * totals.types * uniform_prob / total if total else 1.0)
        for backoff in unigram_backoffs
    ]

    contexts_df = words_df.filter("toxic_opened > toxic_followers").select(
        F.col("word").alias("context"), *COUNT_COLUMNS[2:]
    )
    unigram_probs = (
        _mixture_probability(label).alias(f"{label}_lower") for label in CLASSES
    )
    unigram_probs_df = words_df.filter("toxic_count > 0").select("word", *unigram_probs)
    bigrams_df = counts_df.filter("context IS NOT NULL").drop(*COUNT_COLUMNS[2:])
    bigrams_df = materialize(
        adaptive_join(
            adaptive_join(bigrams_df, contexts_df, ["context"]),
            unigram_probs_df,
            ["word"],
        )
    )
    for label in CLASSES:
        bigrams_df = _with_mixture(
            bigrams_df, label, F.col(f"{label}_opened"), F.col(f"{label}_followers")
        )
    context_count = F.expr("max(ordinary_opened + toxic_opened) AS opened")
    backoffs = materialize_with_size(
        bigrams_df.groupBy("context").agg(context_count, *map(_backoff_weight, CLASSES))
    )
    bigrams_df = adaptive_join(bigrams_df, backoffs, ["context"])

    def select_terms(
        df: DataFrame, kind: int, key_expr: str, count: Column, ratios: list[Column]
    ) -> DataFrame:
        log_ratios = (F.ln(ratio).alias(label) for label, ratio in zip(CLASSES, ratios))
        frequency_level = F.floor(4 * F.log2(count + 1)).alias("level")
        return df.select(
            F.lit(kind).alias("kind"),
            F.expr(key_expr).alias("key"),
            frequency_level,
            *log_ratios,
        )

    corrections = [
        _mixture_probability(label) / F.expr(f"{label}_backoff * {label}_lower")
        for label in CLASSES
    ]
    word_terms_df = select_terms(
        words_df,
        WORDS,
        "word",
        pooled_count,
        [
            _mixture_probability(label) / prob
            for label, prob in zip(CLASSES, unseen_probs)
        ],
    )
    bigram_terms_df = select_terms(
        bigrams_df, PAIRS, "shiftleft(context, 32) | word", pooled_count, corrections
    )
    backoff_weights = [F.col(f"{label}_backoff") for label in CLASSES]
    backoff_terms_df = select_terms(
        backoffs.table, BACKOFFS, "context", F.col("opened"), backoff_weights
    )
    return word_terms_df.union(bigram_terms_df).union(backoff_terms_df), np.log(
        unseen_probs
    )


def _build_toxicity_model(
    terms_df: DataFrame, unseen_log_probs: np.ndarray
) -> ToxicityModel:
    """Build the model, collecting all terms to the driver if they fit within the broadcast limit.

    Otherwise, collect the highest frequency levels that fit in half the limit and build a Bloom filter for the rest.
    A context's level is never below that of its bigrams, so a collected bigram's backoff weight is also collected.
    """
    max_bytes = broadcast_limit(terms_df.sparkSession)
    overflow = None
    levels, term_counts = (
        np.array(sorted(terms_df.groupBy("level").count().collect(), reverse=True), int)
        .reshape(-1, 2)
        .T
    )
    if term_counts.sum() * TERM_BYTES > max_bytes:
        over_budget = np.cumsum(term_counts) * TERM_BYTES > max_bytes // 2
        is_rare = F.col("level") <= int(levels[over_budget][0])
        terms_df, overflow_df = terms_df.filter(~is_rare), materialize(
            terms_df.filter(is_rare).drop("level")
        )
        overflow_count = int(term_counts[over_budget].sum())
        num_shards = task_count(
            terms_df.sparkSession,
            overflow_count,
            fewest_rows=1,
            most_rows=TERMS_PER_SHARD,
        )
        overflow = OverflowTerms(
            overflow_df,
            _build_bloom_filter(
                overflow_df, max(1, min(overflow_count, max_bytes // 16))
            ),
            num_shards,
        )
    return ToxicityModel(
        *_build_log_tables(
            _term_records(terms_df.drop("level").toArrow()), unseen_log_probs
        ),
        overflow=overflow,
    )


def _term_records(terms: pa.Table | pa.RecordBatch) -> np.ndarray:
    log_values = np.column_stack([terms[label].to_numpy() for label in CLASSES])
    return build_records(
        TERM_DTYPE, terms["key"].to_numpy(), terms["kind"].to_numpy(), log_values
    )


def _build_log_tables(
    terms: np.ndarray, unseen_log_probs: np.ndarray | float = 0.0
) -> list[LogTable]:
    """Build one lookup table per term kind. The input word terms are relative to ``unseen_log_probs``."""

    def build_table(
        kind: int, key_type: type, default: np.ndarray | float = 0.0
    ) -> LogTable:
        rows = np.flatnonzero(terms["kind"] == kind)
        rows = rows[np.argsort(terms["key"][rows].astype(key_type))]
        return LogTable(
            terms["key"][rows].astype(key_type),
            np.vstack([terms["logs"][rows], [0, 0]]) + default,
        )

    return [
        build_table(WORDS, np.uint32, unseen_log_probs),
        build_table(PAIRS, np.uint64),
        build_table(BACKOFFS, np.uint32),
    ]


def _build_bloom_filter(terms_df: DataFrame, num_cells: int) -> np.ndarray:
    """Build a Bloom filter of ``num_cells`` 64-bit cells, setting two bits per term.

    The modulus is odd so that both halves of a bigram key affect the slot.
    """
    slots_df = terms_df.selectExpr(
        "key", f"pmod(key ^ kind, {64 * num_cells - 1}) AS slot"
    )
    bits = F.expr(
        f"bit_or(shiftleft(1L, int(slot & 63)) | shiftleft(1L, int(pmod(key, {BLOOM_SECOND_BIT_MODULUS})))) AS bits"
    )
    cells = slots_df.groupBy(F.shiftright("slot", 6).alias("cell")).agg(bits).toArrow()
    bloom = np.zeros(num_cells, np.int64)
    bloom[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(bloom: np.ndarray, kind: int, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that have both bits set in a filter from `_build_bloom_filter`."""
    slots = (keys ^ kind) % (64 * len(bloom) - 1)
    candidates = np.flatnonzero(bloom[slots >> 6] >> (slots & 63) & 1)
    return candidates[
        np.flatnonzero(
            bloom[slots[candidates] >> 6]
            >> (keys[candidates] % BLOOM_SECOND_BIT_MODULUS)
            & 1
        )
    ]


def _partition_by_shard(
    records: np.ndarray, num_shards: int
) -> list[tuple[int, bytes]]:
    return partition_records(records, splitmix64(records["key"]) % num_shards)


def _lookup_sharded_terms(
    lookups_df: DataFrame, terms_df: DataFrame, num_shards: int
) -> DataFrame:
    """Sum the terms per text for each lookup batch. Each task holds its shard in memory and streams the lookups."""
    schema = arrow_schema(SHARD_BATCH_SCHEMA)

    def partition_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_arrow_batch(
                (
                    (None, *shard_batch)
                    for shard_batch in _partition_by_shard(
                        _term_records(batch), num_shards
                    )
                ),
                schema,
            )

    def resolve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_terms = [np.empty(0, TERM_DTYPE)]
        tables = None
        for batch in batches:
            results = []
            for block_id, shard_id, packed in zip(*batch.to_pydict().values()):
                if block_id is None:
                    shard_terms.append(unpack_records(packed, TERM_DTYPE))
                else:
                    tables = tables or _build_log_tables(np.concatenate(shard_terms))
                    results.append(
                        (
                            block_id,
                            shard_id,
                            pack_records(
                                _sum_terms_by_text(
                                    unpack_records(packed, LOOKUP_DTYPE), tables
                                )
                            ),
                        )
                    )
            yield to_arrow_batch(results, schema)

    shard_batches_df = (
        terms_df.mapInArrow(partition_terms, SHARD_BATCH_SCHEMA)
        .union(lookups_df)
        .repartitionById(num_shards, "shard")
    )
    return shard_batches_df.sortWithinPartitions(F.asc_nulls_first("block")).mapInArrow(
        resolve_lookups, SHARD_BATCH_SCHEMA
    )


def _sum_terms_by_text(lookups: np.ndarray, tables: list[LogTable]) -> np.ndarray:
    log_values = np.empty((len(lookups), len(CLASSES)))
    for kind, table in enumerate(tables):
        kind_mask = lookups["kind"] == kind
        log_values[kind_mask] = table.at(
            lookups["key"][kind_mask].astype(table.keys.dtype)
        )
    text_indices, group_indices = np.unique(lookups["text"], return_inverse=True)
    sums = np.column_stack(
        [
            np.bincount(group_indices, column * lookups["times"])
            for column in log_values.T
        ]
    )
    return build_records(LOOKUP_RESULT_DTYPE, text_indices, sums)[sums.any(axis=1)]


def _mean_log_likelihoods(shard_batches_df: DataFrame) -> DataFrame:
    """Compute per-word log-likelihoods by ``digest`` from each block's subtotals (shard -1) and lookup results."""
    schema_ddl = f"digest binary, {LIKELIHOOD_SCHEMA}"
    schema = arrow_schema(schema_ddl)

    def aggregate_block(block: pa.Table) -> pa.Table:
        # Terms are summed in shard, kind and key order, so identical texts get bit-identical sums in any block.
        subtotals, *results = block.sort_by("shard")["records"].to_pylist()
        text_totals = unpack_records(subtotals, SUBTOTAL_DTYPE)
        for result in (
            unpack_records(packed, LOOKUP_RESULT_DTYPE) for packed in results
        ):
            text_totals["logs"][result["text"]] += result["logs"]
        lengths = text_totals["length"]
        means = (
            pa.array(total / np.maximum(lengths, 1), mask=lengths == 0)
            for total in text_totals["logs"].T
        )
        return pa.table([text_totals["digest"].tolist(), *means], schema=schema)

    return (
        shard_batches_df.groupBy("block")
        .applyInArrow(aggregate_block, schema_ddl)
        .dropDuplicates(["digest"])
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit Platt scaling on a histogram of the margins of all labelled texts."""
    scored_df = model.with_likelihoods(examples, "logs")
    margin = F.expr(
        f"least(greatest(logs.toxic - logs.ordinary, -{MARGIN_LIMIT}), {MARGIN_LIMIT})"
    )
    bins = (
        scored_df.groupBy(F.round(margin, MARGIN_DIGITS), "label")
        .agg(F.count("logs.toxic"))
        .collect()
    )
    margins, is_toxic, counts = np.array(sorted(bins), float).reshape(-1, 3).T
    num_toxic = counts @ is_toxic
    num_ordinary = counts @ (1 - is_toxic)
    if not num_toxic:
        return replace(model, intercept=-math.log(num_ordinary + 2), slope=0.0)
    targets = np.where(
        is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_ordinary + 2)
    )
    features = np.column_stack([np.ones_like(margins), margins])
    intercept, slope = fit_logistic(
        features, targets, counts, np.zeros(2), SLOPE_PENALTY
    ).tolist()
    return replace(model, intercept=intercept, slope=slope)
