"""Shared training utilities: label preparation, reproducible bounded sampling and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.conditions import quoted
from plumbline.llm.expressions import text_or_empty
from plumbline.operators.joins import adaptive_join, materialize_with_size
from plumbline.runtime import materialize

HASH_RANGE = 1 << 62
# The Bloom filter of labelled ids has 2**FILTER_SLOT_BITS 64-bit slots. Each id sets FILTER_HASHES bits in one slot.
FILTER_SLOT_BITS, FILTER_HASHES = 20, 4
NEWTON_STEPS = 100


def bounded_sample(
    df: DataFrame, num_rows: int, limit: int, id_col: str, seed: int
) -> DataFrame:
    """Return up to ``limit`` of the ``num_rows`` input rows, choosing those with the smallest seeded id hashes.

    A pre-filter reduces the input to slightly more than ``limit`` rows, so the final sort does not grow with the input.
    """
    if num_rows <= limit:
        return df
    id_hash = F.pmod(F.xxhash64(F.lit(seed), F.col(quoted(id_col))), HASH_RANGE)
    fraction = min(1.0, (limit + 8 * limit**0.5 + 8) / num_rows)
    return (
        df.filter(id_hash <= int(fraction * HASH_RANGE)).orderBy(id_hash).limit(limit)
    )


def clean_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``id``. Null ids and labels are dropped; conflicting labels resolve to true."""
    normalized_df = labels.select(
        F.col(quoted(id_col)).alias("id"),
        F.col(quoted(label_col)).cast("boolean").alias("label"),
    )
    return normalized_df.dropna().groupBy("id").agg(F.max("label").alias("label"))


def join_texts_with_labels(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Join documents to the output of `clean_labels`, returning ``id``, ``text`` and ``label``.

    The result is cheap to re-read. If the labels are too large to broadcast, a Bloom filter drops most unlabelled
    texts before the single shuffle.
    """
    texts_df = docs.selectExpr(
        f"{quoted(id_col)} AS id", f"{text_or_empty(text_col)} AS text"
    )
    labels = materialize_with_size(labels)
    if labels.portions == 1:
        return adaptive_join(texts_df, labels, ["id"])
    id_hash = "xxhash64(string(id))"
    slot = F.expr(f"shiftrightunsigned({id_hash}, {64 - FILTER_SLOT_BITS})").alias(
        "slot"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({id_hash}, {6 * i}) & 63))"
        for i in range(FILTER_HASHES)
    )
    bloom_df = labels.table.groupBy(slot).agg(F.expr(f"bit_or({bitmask}) AS bits"))
    candidates_df = (
        adaptive_join(texts_df.select("*", slot), bloom_df, ["slot"])
        .filter(f"(bits | {bitmask}) = bits")
        .select("id", "text")
    )
    return materialize(adaptive_join(candidates_df, labels, ["id"]))


def logistic_column(log_odds: Column) -> Column:
    """Apply the logistic function to a column."""
    return 1 / (1 + F.exp(-log_odds))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without numerical overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression with soft targets using damped Newton steps.

    Rows are weighted by ``counts``, and an L2 penalty shrinks the coefficients towards ``prior``.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return counts @ (
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(NEWTON_STEPS):
        probs = logistic(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.lstsq(hessian, gradient)[0]
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights
