"""Detect and redact personal data (PII) with weak supervision, using only SQL functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each (see `personal_data_rules`).
A single aggregation over all documents counts the candidates by votes and features, producing a table of bounded size.
Expectation-maximisation estimates each labeler's reliability from that table. The resulting soft labels train a
logistic span classifier, which also uses the span length and the preceding word as features.

The classifier is applied as a single row-level expression, so texts are never shuffled. No labelled data is required.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.conditions import quoted
from plumbline.functions.design import number
from plumbline.functions.names import unique_column_name
from plumbline.llm.expressions import let, literal, prefix_scan, text_or_empty
from plumbline.llm.personal_data_rules import FINDERS, LABELERS, PiiRecognizer
from plumbline.llm.training import fit_logistic, logistic

CONTEXT_CHARS = 48
LENGTH_CLASSES, WORD_CLASSES = 8, 32
# The prior accuracies carry the same weight as this many observed votes.
PRIOR_PSEUDOCOUNT = 20
EM_STEPS = 1_000
L2_PENALTY = 1.0
CHUNK_CHARS = 1024


@dataclass(frozen=True)
class SpanClassifier:
    """Per-recognizer labeler ``reliabilities`` and ``weights`` for the vote, length and preceding-word features."""

    finders: Sequence[PiiRecognizer]
    reliabilities: np.ndarray
    weights: np.ndarray
    threshold: float

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``spans``: an array of ``kind``, ``start``, ``end``, ``base`` and ``probability`` structs.

        Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by start, then by
        recognizer. Base spans are always reported; others must meet ``threshold`` and end after all preceding spans.
        All rows are preserved, including duplicates, and texts are scanned without truncation. A null or empty text
        yields an empty array, and empty input yields an empty DataFrame.
        """
        return docs.withColumn(
            "spans", F.expr(let(self._spans(), text=text_or_empty(text_col)))
        )

    def redact(
        self, docs: DataFrame, text_col: str = "text", length_col: str | None = None
    ) -> DataFrame:
        """Replace each span with a placeholder such as ``[EMAIL]``, and update ``length_col`` for redacted texts.

        Overlapping spans are merged. Rows without spans, including those with null text, are left unchanged.
        """
        replacement_sql = let(
            "concat(array_join(transform(spans, (span, i) -> if(span.start < resume[i], '', "
            f"concat({_chunked_substring_sql('resume[i]', 'span.start')}, '[', upper(span.kind), ']'))), ''), "
            "substr(text, element_at(resume, -1) + 1))",
            chunks=f"regexp_extract_all(text, '(?s).{{1,{CHUNK_CHARS}}}', 0)",
            resume=f"concat(array(0), {prefix_scan('spans.end', 'greatest({}, {})')})",
        )
        temp_col = unique_column_name("redacted", docs)
        redacted_sql = let(
            f"if(size(spans) > 0, {replacement_sql}, NULL)",
            text=text_or_empty(text_col),
            spans=self._spans(),
        )
        updates = {text_col: F.col(temp_col)} | (
            {length_col: F.length(temp_col)} if length_col else {}
        )
        updated_cols = {
            column: F.coalesce(value, quoted(column))
            for column, value in updates.items()
        }
        return (
            docs.withColumn(temp_col, F.expr(redacted_sql))
            .withColumns(updated_cols)
            .drop(temp_col)
        )

    def _spans(self) -> str:
        """Build the SQL expression for the accepted spans in ``text``."""

        def score_span_sql(index: int, recognizer: PiiRecognizer) -> str:
            vote_weights, length_weights, word_weights = np.split(
                self.weights[index], [len(LABELERS), -WORD_CLASSES]
            )
            terms = [
                f"{number(weight)} * votes[{i}]"
                for i, weight in enumerate(vote_weights)
            ]
            for weights, feature in (
                (length_weights, "length_class"),
                (word_weights, "word_class"),
            ):
                terms.append(f"array({', '.join(map(number, weights))})[{feature}]")
            return (
                f"struct(stop - length(found) AS start, {index} AS finder, stop AS end, "
                f"{literal(recognizer.kind)} AS kind, {recognizer.base} AND votes[0] = 1 AS base, "
                f"1 / (1 + exp(-({' + '.join(terms)}))) AS probability)"
            )

        candidates = _candidate_spans_sql(self.finders, score_span_sql)
        return let(
            "transform(filter(accepted, (span, i) -> span.base OR span.end > coalesce(get(reach, i - 1), 0)), span -> "
            "struct(span.kind AS kind, span.start AS start, span.end AS end, span.base AS base, "
            "span.probability AS probability))",
            accepted=f"sort_array(filter({candidates}, span -> span.base OR span.probability >= {self.threshold}))",
            reach=prefix_scan("accepted.end", "greatest({}, {})"),
        )


def fit_span_classifier(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[PiiRecognizer] = FINDERS,
    threshold: float = 0.7,
) -> SpanClassifier:
    """Fit a classifier on the candidate spans of all texts. Duplicate rows are counted separately.

    A recognizer with no candidates keeps the prior accuracies. A span on which every labeler abstains has a
    probability near 0.5, so a higher ``threshold`` excludes it.
    """
    features_sql = _candidate_spans_sql(
        recognizers,
        lambda index, _: f"concat(array({index}, length_class, word_class), votes)",
    )
    patterns_df = docs.select(
        F.explode(F.expr(let(features_sql, text=text_or_empty(text_col)))).alias(
            "pattern"
        )
    )
    pattern_counts = sorted(
        [count, *pattern]
        for pattern, count in patterns_df.groupBy("pattern").count().collect()
    )
    count_table = np.array(pattern_counts, np.int64).reshape(-1, 4 + len(LABELERS))
    reliabilities, weights = [], []
    for index in range(len(recognizers)):
        rows = count_table[count_table[:, 1] == index]
        counts, votes = rows[:, 0], rows[:, 4:]
        reliabilities.append(
            estimate_reliabilities(votes, counts, np.array(list(LABELERS.values())))
        )
        # A labeler that does no better than chance is ignored rather than inverted.
        vote_weights = np.maximum(_log_odds(reliabilities[-1]), 0)
        features = np.hstack(
            [
                votes,
                np.eye(LENGTH_CLASSES)[rows[:, 2]],
                np.eye(WORD_CLASSES)[rows[:, 3]],
            ]
        )
        prior = np.pad(vote_weights, (0, LENGTH_CLASSES + WORD_CLASSES))
        weights.append(
            fit_logistic(
                features, logistic(votes @ vote_weights), counts, prior, L2_PENALTY
            )
        )
    return SpanClassifier(
        recognizers, np.array(reliabilities), np.array(weights), threshold
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote pattern counts (Dawid and Skene, 1979).

    Assumes a latent true label with a uniform prior and independent labeler errors.
    """
    votes, inverse = np.unique(votes, axis=0, return_inverse=True)
    counts = np.bincount(inverse, counts, len(votes))
    reliabilities = priors
    for _ in range(EM_STEPS):
        pii_probs = logistic(votes @ _log_odds(reliabilities))
        correct = (counts * pii_probs) @ (votes > 0) + (counts * (1 - pii_probs)) @ (
            votes < 0
        )
        previous = reliabilities
        reliabilities = (correct + PRIOR_PSEUDOCOUNT * priors) / (
            counts @ (votes != 0) + PRIOR_PSEUDOCOUNT
        )
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-9):
            break
    return reliabilities


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _candidate_spans_sql(
    recognizers: Sequence[PiiRecognizer],
    build_element: Callable[[int, PiiRecognizer], str],
) -> str:
    """Build the SQL expression for an array with one element per candidate span in ``text``.

    ``build_element`` returns the SQL for an element, which can reference ``found``, ``stop``, ``votes``,
    ``length_class`` and ``word_class``. Offsets are cumulative sums of the match and gap lengths.
    """
    last_word = (
        rf"regexp_extract(lower(before), {literal(r'(?<!\p{L})(\p{L}++)\P{L}*+\z')})"
    )
    arrays = []
    for index, recognizer in enumerate(recognizers):
        candidate_sql = let(
            build_element(index, recognizer),
            stop="stops[i]",
            before=f"right(gaps[i], {CONTEXT_CHARS})",
            after=f"left(gaps[i + 1], {CONTEXT_CHARS})",
            votes=f"array({', '.join(map(recognizer.votes().get, LABELERS))})",
            length_class=f"least(int(log2(length(found))), {LENGTH_CLASSES - 1})",
            word_class=f"pmod(hash({last_word}), {WORD_CLASSES})",
        )
        spans_sql = let(
            f"transform(matches, (found, i) -> if(length(found) >= {recognizer.min_length}, {candidate_sql}, NULL))",
            gaps=f"split(text, {literal(recognizer.pattern)}, -1)",
            stops=prefix_scan(
                "transform(matches, (found, i) -> length(gaps[i]) + length(found))"
            ),
        )
        matches = f"if({recognizer.needs}, regexp_extract_all(text, {literal(recognizer.pattern)}, 0), array())"
        arrays.append(
            let(f"if(size(matches) > 0, {spans_sql}, array())", matches=matches)
        )
    return let(
        f"filter(concat({', '.join(arrays)}), one -> one IS NOT NULL)",
        has_digit="text RLIKE '[0-9]'",
    )


def _chunked_substring_sql(start: str, stop: str) -> str:
    """Build SQL that extracts a substring from ``chunks``, since ``substr`` always scans from the start of a string."""
    first_chunk, last_chunk = (
        f"int({position} div {CHUNK_CHARS})" for position in (start, stop)
    )
    joined_chunks = f"array_join(transform(sequence({first_chunk}, {last_chunk}), chunk -> get(chunks, chunk)), '')"
    return f"substr({joined_chunks}, {start} % {CHUNK_CHARS} + 1, {stop} - {start})"
