"""Rule-based quality filtering: compute text metrics once, then evaluate policies with bitmask operations.

`compute_quality_metrics` returns each document's metrics with one failure bit per rule. A `Policy` is a versioned set
of rules, so a new policy or the effect of dropping a rule can be evaluated without rescanning the texts.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.conditions import quoted
from plumbline.functions.names import unique_column_name
from plumbline.llm.words import EncodedWords, encode_parts, apply_text_udf, split_words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
MAX_RULES = 63
QUALITY_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters out of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur more than once",
    "dup_line_chars": "code points in the repeated lines",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words in capitals",
    "n_top_word": "occurrences of the most frequent word",
}


class Rule(NamedTuple):
    """A SQL failure condition over the `QUALITY_METRICS`. Its index in the rule list is its bit position."""

    name: str
    fails: str


# Append new rules at the end so that previously stored bitmasks remain valid.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule("repeated_lines", "100 * dup_line_chars > 30 * (word_chars + n_words)"),
    Rule("few_letters", "100 * n_letter_words < 70 * n_words"),
    Rule("shouting", "100 * n_upper_words > 50 * n_words"),
    Rule("one_word_dominates", "100 * n_top_word > 30 * n_words"),
)


class Policy(NamedTuple):
    """A versioned set of rule names. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        """Return this policy's bitmask for a metrics table computed with ``rules``."""
        bits = {rule.name: 1 << bit for bit, rule in enumerate(rules)}
        if unknown := set(self.rules) - set(bits):
            raise ValueError(
                f"Policy {self.version} names unknown rules: {sorted(unknown)}"
            )
        return sum(bits[name] for name in set(self.rules))

    def keeps(self, rules: Sequence[Rule] = RULES) -> Column:
        """Return a predicate that is true for rows that pass all of this policy's rules."""
        return F.col("failed_rules").bitwiseAND(self.mask(rules)) == 0


BASE_POLICY = Policy(1, ("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(2, tuple(rule.name for rule in RULES[:8]))


def compute_quality_metrics(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the id, `QUALITY_METRICS` and ``failed_rules`` bitmask for every row, without a shuffle.

    Rows with duplicate or null ids are preserved. Texts are never truncated, and all metrics are 0 for null or blank
    text. A rule whose condition is null passes. Other columns are ignored, and empty input yields an empty DataFrame.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"A ledger holds at most {MAX_RULES} rules, not {len(rules)}")
    temp_col = unique_column_name("measured", docs)
    key = F.col(quoted(id_col))
    metrics = apply_text_udf(
        measure_texts,
        text_col,
        ", ".join(f"{column} bigint" for column in QUALITY_METRICS),
    )
    mask_sql = " | ".join(
        [
            "0L",
            *(f"if({rule.fails}, {1 << bit}L, 0L)" for bit, rule in enumerate(rules)),
        ]
    )
    return (
        docs.select(key, metrics.alias(temp_col))
        .select(key, f"{temp_col}.*")
        .withColumn("failed_rules", F.expr(mask_sql))
    )


def apply_policy(
    metrics_df: DataFrame,
    policy: Policy = CURRENT_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``policy_version`` and a ``kept`` flag indicating whether each row passes the policy."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(rules), "policy_version": F.lit(policy.version)}
    )


def ablate(
    metrics_df: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Per policy and rule, count kept and failing documents, and the documents and words regained by dropping the rule.

    ``always_with`` is the bitmask of rules failed by every document that fails this one, which reveals redundant rules.
    """
    counts_df = metrics_df.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def build_rule_stats(policy: Policy, rule: str) -> Column:
        bit = Policy(policy.version, (rule,)).mask(rules)
        mask = policy.mask(rules)
        fails_rule = f"WHERE failed_rules & {bit} > 0"
        fails_only_rule = f"WHERE failed_rules & {mask} = {bit}"
        return F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.expr(
                f"coalesce(sum(docs) FILTER (WHERE failed_rules & {mask} = 0), 0)"
            ).alias("n_kept"),
            F.expr(f"coalesce(sum(docs) FILTER ({fails_rule}), 0)").alias("n_failed"),
            F.expr(f"coalesce(sum(docs) FILTER ({fails_only_rule}), 0)").alias(
                "n_regained"
            ),
            F.expr(f"coalesce(sum(words) FILTER ({fails_only_rule}), 0)").alias(
                "words_regained"
            ),
            F.expr(f"bit_and(failed_rules) FILTER ({fails_rule})").alias("always_with"),
        )

    rule_stats = F.array(
        *(
            build_rule_stats(policy, rule)
            for policy in policies
            for rule in policy.rules
        )
    )
    return counts_df.agg(rule_stats.alias("effects")).select(F.inline("effects"))


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the `QUALITY_METRICS` for each text. Words and lines are compared by exact value, not by hash."""
    words = split_words(texts)
    lines = encode_parts(pc.split_pattern(texts, "\n"))

    def lookup_by_code(
        parts: EncodedWords, values: pa.Array | np.ndarray
    ) -> np.ndarray:
        return np.asarray(values)[parts.codes]

    def sum_by_text(
        parts: EncodedWords, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(parts.owners, weights, len(texts)).astype(np.int64)

    word_ids = _factorize_pairs(words.owners, words.codes)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, words.owners, np.bincount(word_ids)[word_ids])
    is_duplicate_line = pd.Index(
        _factorize_pairs(lines.owners, lines.codes)
    ).duplicated()
    symbol_counts = sum(
        pc.count_substring(words.distinct, symbol).to_numpy() for symbol in SYMBOLS
    )
    columns = [
        sum_by_text(words),
        sum_by_text(words, lookup_by_code(words, pc.utf8_length(words.distinct))),
        sum_by_text(words, lookup_by_code(words, symbol_counts)),
        sum_by_text(lines, is_duplicate_line),
        sum_by_text(words, _in_repeated_window(word_ids, words.owners)),
        sum_by_text(
            lines,
            is_duplicate_line * lookup_by_code(lines, pc.utf8_length(lines.distinct)),
        ),
        sum_by_text(
            words,
            lookup_by_code(words, pc.match_substring_regex(words.distinct, r"\pL")),
        ),
        sum_by_text(words, lookup_by_code(words, pc.utf8_is_upper(words.distinct))),
        top_word_counts,
    ]
    return pa.StructArray.from_arrays(columns, list(QUALITY_METRICS))


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(first, second)`` pair as a dense integer id."""
    return pd.factorize(
        first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second
    )[0]


def _in_repeated_window(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag words covered by an n-gram that repeats within its text. ``word_ids`` identify (text, word) pairs."""
    ngram_ids = word_ids
    for offset in range(1, WINDOW_WORDS):
        ngram_ids = _factorize_pairs(ngram_ids[:-1], word_ids[offset:])
    is_repeated = (np.bincount(ngram_ids)[ngram_ids] > 1) & (
        text_ids[: len(ngram_ids)] == text_ids[WINDOW_WORDS - 1 :]
    )
    covered = np.zeros(len(word_ids), bool)
    for offset in range(WINDOW_WORDS):
        covered[offset : offset + len(ngram_ids)] |= is_repeated
    return covered
