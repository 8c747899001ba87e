"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal updates.

Texts are tokenized into runs of alphanumeric characters and runs of other symbols. Features are n-grams of the tokens
and of their shapes (lower case, capitalised, upper case, other, or a repeat of the previous token). Each feature value
is the square root of its relative frequency, which normalises for text length.

Features for the training sample are computed once and materialized in shards. In each epoch, every shard runs
follow-the-regularised-leader (McMahan et al., 2013) from the same initial state, and the resulting states are averaged.
"""

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.training import (
    bounded_sample,
    join_texts_with_labels,
    logistic,
    clean_labels,
)
from plumbline.llm.words import Tokens, apply_text_udf, splitmix64, split_words
from plumbline.runtime import materialize, materialize_with_totals

TOKEN = re.compile(r"\w+|\W+")
LOWER, CAPITALISED, UPPER, OTHER, REPEATED = range(1, 6)
SHAPE_BITS = 3
FEATURE = np.dtype([("bucket", "<u4"), ("value", "<f4")])
# Each token produces several features, so use smaller batches than other text UDFs.
BATCH_MAX_BYTES = 2 << 20
SHARD_EXAMPLES = 2_000
MIN_SHARDS = 2
MAX_SHARDS = 12


@dataclass(frozen=True)
class HashingConfig:
    """Feature hashing settings: the maximum n-gram length and the number of bits in a bucket index."""

    ngram: int = 2
    bits: int = 18

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated sparse feature vectors of the texts and the row index of each entry."""
        words = split_words(texts)
        word_tokens = [
            [_encode_token(token) for token in TOKEN.findall(word)]
            for word in words.spellings()
        ]
        encoded, text_ids = words.expand(pa.array(word_tokens, pa.list_(pa.uint64())))
        tokens = Tokens(encoded >> SHAPE_BITS, text_ids)
        shapes = Tokens(
            np.where(
                tokens.values == tokens.before(1), REPEATED, encoded % (1 << SHAPE_BITS)
            ),
            text_ids,
        )
        keys = []
        rows = text_ids.astype(np.uint64) << self.bits
        for sequence in (tokens, shapes):
            hashes = np.uint64(0)
            for lag in range(self.ngram):
                hashes = splitmix64(
                    hashes + (sequence.before(lag) if lag else sequence.values)
                )
                keys.append(rows | hashes >> (64 - self.bits))
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = (keys >> self.bits).astype(np.int64)
        entries = np.empty(len(keys), FEATURE)
        entries["bucket"], entries["value"] = keys % (1 << self.bits), np.sqrt(
            counts / np.bincount(text_ids)[rows]
        )
        return entries, rows

    def packed(self, texts: pa.Array) -> pa.Array:
        """Serialize each text's sparse feature vector to bytes."""
        entries, rows = self.features(texts)
        vectors = np.split(entries, np.searchsorted(rows, np.arange(len(texts))))[1:]
        return pa.array([vector.tobytes() for vector in vectors], pa.binary())


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with learning rate ``alpha``, smoothing ``beta`` and L1 and L2 penalties.

    The state holds ``z`` and ``n`` for each bucket, with the bias in the last position.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised objective over the accumulated gradients."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, z: np.ndarray, n: np.ndarray, entries: np.ndarray, label: bool
    ) -> None:
        """Update the state in place with one training example."""
        buckets = np.append(entries["bucket"], len(z) - 1)
        values = np.append(entries["value"], 1.0)
        old_z, old_n = z[buckets], n[buckets]
        weights = self.weights(old_z, old_n)
        gradient = (logistic(np.sum(weights * values)) - label) * values
        n[buckets] = new_n = old_n + gradient**2
        z[buckets] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. ``weights`` holds one weight per hash bucket, followed by the bias."""

    hashing: HashingConfig
    weights: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Compute the probability of label 1 with a sparse dot product. Texts without tokens use only the bias."""

        def score_batch(texts: pa.Array) -> pa.Array:
            entries, rows = self.hashing.features(texts)
            dot_products = np.bincount(
                rows, self.weights[entries["bucket"]] * entries["value"], len(texts)
            )
            return pa.array(logistic(dot_products + self.weights[-1]))

        return apply_text_udf(score_batch, text_col, "double", BATCH_MAX_BYTES)

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score``, without a shuffle.

        A row's score depends only on its full text, so identical texts get the same score. Null is scored as empty.
        """
        return docs.withColumn("score", self.score(text_col))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 20_000,
    epochs: int = 4,
    hashing: HashingConfig = HashingConfig(),
    ftrl: Ftrl = Ftrl(),
    seed: int = 42,
) -> QualityModel:
    """Train on the full texts of a seeded sample of at most ``max_examples`` labelled ids.

    Documents without an id or label are ignored, and duplicate rows count as separate examples. With no examples (e.g.
    empty inputs), all texts score 0.5. The model does not depend on the order or the partitioning of the input.
    """
    labels_df, (num_labels,) = materialize_with_totals(
        clean_labels(labels, id_col, label_col), F.lit(1)
    )
    sample_df = join_texts_with_labels(
        docs,
        bounded_sample(labels_df, num_labels, max_examples, "id", seed),
        id_col,
        text_col,
    )
    shuffle_key = F.xxhash64(F.lit(seed), "id", "text").alias("turn")
    examples_df = sample_df.select(
        shuffle_key,
        "label",
        apply_text_udf(hashing.packed, "text", "binary", BATCH_MAX_BYTES).alias(
            "vector"
        ),
    )
    num_shards = max(
        MIN_SHARDS,
        min(MAX_SHARDS, math.ceil(min(num_labels, max_examples) / SHARD_EXAMPLES)),
    )
    partitioned_df = examples_df.repartitionById(
        num_shards, F.pmod("turn", num_shards).cast("int")
    )
    train_df = materialize(partitioned_df.sortWithinPartitions("turn"))
    state = np.zeros((2, (1 << hashing.bits) + 1))
    for _ in range(epochs):
        state = _train_epoch(train_df, ftrl, state)
    return QualityModel(hashing, ftrl.weights(*state))


def _encode_token(token: str) -> int:
    """Pack the hash of the lower-cased token into the high bits and its shape into the low bits."""
    shape = (
        LOWER
        if token.islower()
        else CAPITALISED if token.istitle() else UPPER if token.isupper() else OTHER
    )
    return zlib.crc32(token.lower().encode()) << SHAPE_BITS | shape


def _train_epoch(
    train_df: DataFrame, ftrl: Ftrl, initial_state: np.ndarray
) -> np.ndarray:
    """Train each shard from ``initial_state`` and average the resulting states, weighted by example count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, num_examples = initial_state.copy(), 0
        for batch in batches:
            num_examples += len(batch)
            for vector, label in zip(batch["vector"], batch["label"].to_pylist()):
                ftrl.learn(*state, np.frombuffer(vector.as_buffer(), FEATURE), label)
        if num_examples:
            yield pa.record_batch(
                {
                    "examples": [num_examples],
                    "state": [state.astype(np.float32).tobytes()],
                }
            )

    results = train_df.mapInArrow(
        train_partition, "examples bigint, state binary"
    ).collect()
    states = [
        np.frombuffer(row.state, np.float32).reshape(initial_state.shape)
        for row in results
    ]
    return (
        np.average(states, axis=0, weights=[row.examples for row in results])
        if results
        else initial_state
    )
