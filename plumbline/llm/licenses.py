"""License detection using patience diff alignment.

Each template is aligned with a window of text around every occurrence of its rarest keyword. Words that are unique on
both sides serve as anchors. The longest increasing subsequence of anchors is kept, and the gaps between them are
aligned recursively. Coverage is the fraction of template words aligned, so matching tolerates inserted names, reflowed
lines and comment markers. If there is no match, the window expands one keyword occurrence at a time, and gap sizes
distinguish a notice with inserted clauses from words that are merely scattered through the text.

A substring prefilter in the JVM avoids sending texts that cannot match to Python. No shuffle is required.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.names import unique_column_name
from plumbline.llm.expressions import text_or_empty
from plumbline.llm.license_templates import TEMPLATES, LicenseTemplate
from plumbline.llm.words import apply_text_udf

WORD = re.compile(r"[^\W_]+")
MATCHES_SCHEMA = "array<struct<license string, coverage double, start int, end int>>"
MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
# Maximum number of words between consecutive aligned words of the same notice.
MAX_GAP = 36

Pair = tuple[int, int]


class NormalizedTemplate(NamedTuple):
    """A license template tokenized into normalized words."""

    license: str
    keys: list[str]
    words: list[str]

    @property
    def slack(self) -> int:
        """Maximum number of words in a single insertion that still counts as a minor edit."""
        return len(self.words) // 4 + 1


class Alignment(NamedTuple):
    """The word positions in a text that align with one template."""

    license: str
    coverage: float
    places: list[int]


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Add or replace ``licenses``: an array of ``license``, ``coverage``, ``start`` and ``end``, in text order.

    Offsets are zero-based code points, and ``end`` is exclusive. A match must align all keywords and at least
    ``min_coverage`` of its template. Matches that share words are resolved by most aligned words, then highest
    coverage, shortest span and license name. All rows are preserved, including duplicates, and texts are never
    truncated. Null or empty text yields an empty array, and empty input yields an empty DataFrame.
    """
    normalized_templates = [
        NormalizedTemplate(t.license, _tokenize(t.key_words), _tokenize(t.text))
        for t in templates
    ]
    if invalid := [
        t.license
        for t in normalized_templates
        if not t.keys or not set(t.keys) <= set(t.words)
    ]:
        raise ValueError(
            f"These templates need key words that occur in their text: {invalid}"
        )

    def scan_batch(texts: pa.Array) -> pa.Array:
        matches = [
            (
                _find_license_matches(text, normalized_templates, min_coverage)
                if text
                else []
            )
            for text in texts.to_pylist()
        ]
        return pa.array(matches, pa.list_(MATCH_ARROW_TYPE))

    temp_col = unique_column_name("promising", docs)
    text = F.expr(text_or_empty(text_col))
    normalized_docs = docs.withColumn(
        temp_col, F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    )
    has_keyword = reduce(
        or_,
        map(
            F.col(temp_col).contains, sorted({t.keys[0] for t in normalized_templates})
        ),
        F.lit(False),
    )
    prefiltered = normalized_docs.withColumn(temp_col, F.when(has_keyword, text))
    return prefiltered.withColumn(
        "licenses", apply_text_udf(scan_batch, temp_col, MATCHES_SCHEMA)
    ).drop(temp_col)


def patience_align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the (text, template) position pairs of matching words, increasing on both sides."""
    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        text_index, template_index = _unique_word_positions(
            text, text_range
        ), _unique_word_positions(template, template_range)
        anchors = _longest_increasing_subsequence(
            [
                (pos, template_index[word])
                for word, pos in text_index.items()
                if word in template_index
            ]
        )
        if anchors := anchors or _match_prefix_or_suffix(
            text, text_range, template, template_range
        ):
            aligned += anchors
            bounds = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            new_gaps = (
                (range(a + 1, next_a), range(b + 1, next_b))
                for (a, b), (next_a, next_b) in pairwise(bounds)
            )
            gaps += filter(all, new_gaps)
    return sorted(aligned)


def _tokenize(text: str) -> list[str]:
    return [word.lower().replace("licenc", "licens") for word in WORD.findall(text)]


def _unique_word_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}


def _match_prefix_or_suffix(
    text: Sequence[str],
    text_range: range,
    template: Sequence[str],
    template_range: range,
) -> list[Pair]:
    """Align the common prefix of a gap that has no anchors, falling back to its common suffix."""
    for pairs in (
        zip(text_range, template_range),
        zip(reversed(text_range), reversed(template_range)),
    ):
        matched = []
        for a, b in pairs:
            if text[a] != template[b]:
                break
            matched.append((a, b))
        if matched:
            return sorted(matched)
    return []


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence whose second elements increase, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _candidate_windows(
    anchor_pos: int,
    anchor: str,
    positions: dict[str, list[int]],
    template: NormalizedTemplate,
) -> Iterator[slice]:
    """Yield the window around a keyword, then expand it to each keyword occurrence that a match could include."""
    size = len(template.words)
    anchor_offset = template.words.index(anchor)
    min_start = max_start = origin = anchor_pos - anchor_offset
    yield slice(max(0, origin - template.slack), origin + size + template.slack)
    candidate_starts = set()
    for offset, word in enumerate(template.words):
        if word in template.keys:
            low, high = sorted(
                [anchor_pos, anchor_pos + (offset - anchor_offset) * (MAX_GAP + 1)]
            )
            nearby = positions[word][
                bisect_left(positions[word], low) : bisect_left(
                    positions[word], high + 1
                )
            ]
            candidate_starts.update(pos - offset for pos in nearby)
    for start in sorted(
        candidate_starts, key=lambda start: (abs(start - origin), start)
    ):
        if not min_start <= start <= max_start:
            min_start = min(min_start, start)
            max_start = max(max_start, start)
            yield slice(
                max(0, min_start - template.slack), max_start + size + template.slack
            )


def _drop_isolated_pairs(pairs: list[Pair], slack: int) -> list[Pair]:
    """Drop pairs with no neighbour within ``slack`` text words. Return no pairs if a remaining gap exceeds `MAX_GAP`."""
    filtered = sorted(
        {
            pair
            for a, b in pairwise(pairs)
            if b[0] - a[0] - 1 <= slack
            for pair in (a, b)
        }
    )
    return (
        filtered
        if all(b[0] - a[0] - 1 <= MAX_GAP for a, b in pairwise(filtered))
        else []
    )


def _find_alignments(
    words: list[str],
    positions: dict[str, list[int]],
    template: NormalizedTemplate,
    min_coverage: float,
) -> Iterator[Alignment]:
    """Yield the alignment from the narrowest matching window around each occurrence of the rarest keyword."""
    rarest_keyword = min(template.keys, key=lambda keyword: len(positions[keyword]))
    for anchor_pos in positions[rarest_keyword]:
        for num_expansions, window in enumerate(
            _candidate_windows(anchor_pos, rarest_keyword, positions, template)
        ):
            pairs = patience_align(words[window], template.words)
            if num_expansions:
                pairs = _drop_isolated_pairs(pairs, template.slack)
            coverage = len(pairs) / len(template.words)
            if coverage >= min_coverage and {
                template.words[pos] for _, pos in pairs
            }.issuperset(template.keys):
                yield Alignment(
                    template.license,
                    coverage,
                    [window.start + offset for offset, _ in pairs],
                )
                break


def _alignment_sort_key(one: Alignment) -> tuple[int, float, int, str]:
    return -len(one.places), -one.coverage, one.places[-1] - one.places[0], one.license


def _find_license_matches(
    text: str, templates: Sequence[NormalizedTemplate], min_coverage: float
) -> list[tuple[str, float, int, int]]:
    words = _tokenize(text)
    positions = defaultdict(list)
    for pos, word in enumerate(words):
        positions[word].append(pos)
    alignments = [
        alignment
        for template in templates
        for alignment in _find_alignments(words, positions, template, min_coverage)
    ]
    spans = [word.span() for word in WORD.finditer(text)]
    matched_positions = set()
    matches = []
    for alignment in sorted(alignments, key=_alignment_sort_key):
        if matched_positions.isdisjoint(alignment.places):
            matched_positions.update(alignment.places)
            matches.append(
                (
                    alignment.license,
                    alignment.coverage,
                    spans[alignment.places[0]][0],
                    spans[alignment.places[-1]][1],
                )
            )
    return sorted(matches, key=lambda match: match[2])
