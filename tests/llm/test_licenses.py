from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import jobs
from plumbline.llm.license_templates import TEMPLATES, LicenseTemplate
from plumbline.llm.licenses import patience_align, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
MIT = TEMPLATES[0].text
GPL_TEXT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation"""


def collect_licenses(spark, texts, **options):
    return [
        row.licenses
        for row in scan_licenses(make_documents_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    ]


@deterministic_settings
@given(st.permutations("abcdefgh"))
def test_distinct_words_align_along_longest_increasing_subsequence(text):
    lis_length = max(
        size
        for size in range(9)
        for subsequence in combinations(text, size)
        if list(subsequence) == sorted(subsequence)
    )
    assert len(patience_align(text, "abcdefgh")) == lis_length


@deterministic_settings
@given(st.text("abcde", max_size=30), st.text("abcde", max_size=30))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_align(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(
        a < next_a and b < next_b for (a, b), (next_a, next_b) in pairwise(pairs)
    )
    assert len(patience_align(text, text)) == len(text)


def test_repeated_words_are_aligned_between_anchors():
    pairs = patience_align(
        "x the cat of big the hat".split(), "the cat of the hat".split()
    )
    assert pairs == [(1, 0), (2, 1), (3, 2), (5, 3), (6, 4)]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(i, 60)} 😀\n{template.text}\n{generate_text(-i, 60)}"
        for i, template in enumerate(TEMPLATES)
    ]
    for template, text, (match,) in zip(
        TEMPLATES, texts, collect_licenses(spark, texts)
    ):
        assert (match.license, match.coverage, text[match.start : match.end]) == (
            template.license,
            1,
            template.text.strip("."),
        )


def test_edits_lower_coverage_and_scattered_words_do_not_match(spark):
    commented = "\n".join(
        f" * {line}"
        for line in MIT.upper().replace("ANY PERSON", "ANY ACME CUSTOMER").split("\n")
    )
    reordered = " ".join(sorted(MIT.split()))
    scattered = f"under the {generate_text(1, 30)} mit {generate_text(2, 30)} license"
    (edited_match,), *other_matches = collect_licenses(
        spark, [commented, reordered, scattered, MIT[:300]]
    )
    assert edited_match.license == "MIT" and 0.95 < edited_match.coverage < 1
    assert other_matches == [[], [], []]


@pytest.mark.parametrize(
    "ending, name",
    [(", version 3.", "GPL-3.0"), ("; version 2 of the License.", "GPL-2.0")],
)
def test_single_version_gpl_header_is_detected_from_any_keyword(spark, ending, name):
    # These synthetic sentences follow the header and change which keyword is the rarest.
    suffixes = [
        "",
        "See the GNU General Public License.",
        "Parts 2 and 3 have no license.",
        "GNU tools 2, 3, 2, 3.",
    ]
    texts = [f"{GPL_TEXT}{ending} {suffix}" for suffix in suffixes]
    for text, matches in zip(texts, collect_licenses(spark, texts)):
        assert matches == [
            (name, 1, text.index("under"), text.index("version") + len("version 3"))
        ]


def test_distant_keywords_match_only_within_notice(spark):
    # The endings are synthetic.
    endings = [
        f" {generate_text(1, 20)}, version 3.",
        f". {generate_text(1, 60)} version 3.",
        ". See section 2 for details.",
    ]
    endings.append(
        ", either version 3 of the License, or (at your option) any later version."
    )
    matches_per_doc = collect_licenses(spark, [GPL_TEXT + ending for ending in endings])
    assert [[match.license for match in matches] for matches in matches_per_doc] == [
        ["GPL-3.0"],
        [],
        [],
        ["GPL-3.0-or-later"],
    ]


def test_finds_all_notices_in_very_long_text(spark):
    notices = (
        "Released under the MIT Licence. " * 2
        + "Licensed under CC BY-NC 4.0. All rights reserved."
    )
    (matches,) = collect_licenses(
        spark, [f"{MIT} {generate_text(0, 300_000)} {notices}"]
    )
    assert [match.license for match in matches] == ["MIT"] * 3 + [
        "CC-BY-NC-4.0",
        "LicenseRef-All-Rights-Reserved",
    ]


def test_template_ties_are_broken_by_name(spark):
    tied_templates = [
        LicenseTemplate(name, "beer", "buy me a beer") for name in ("second", "first")
    ]
    assert [
        match.license
        for match in collect_licenses(
            spark, ["Please buy me a beer."], templates=tied_templates
        )[0]
    ] == ["first"]
    with pytest.raises(ValueError, match="key words"):
        collect_licenses(
            spark, [], templates=[LicenseTemplate("faulty", "wine", "buy me a beer")]
        )


def test_scan_preserves_input_columns_of_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*EDGE_CASE_TEXTS, MIT, MIT],
            ids=[None] * len(EDGE_CASE_TEXTS) + [7, 7],
        )
    )
    scanned = scan_licenses(docs)
    assert sorted(len(row.licenses) for row in scanned.collect()) == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 1]
    assert scanned.drop("licenses").exceptAll(docs).isEmpty()
    assert scan_licenses(docs.limit(0)).collect() == []


def test_job_finds_license_notices_in_corpus(spark, corpus_dir):
    notices = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "GNU General",
    }
    notices |= {
        "CC-BY-NC-4.0": "CC BY-NC",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    expected = {
        (doc["doc_id"], name)
        for doc in read_parquet_rows(corpus_dir, "documents")
        for name in [name for name, phrase in notices.items() if phrase in doc["text"]]
        or [None]
    }
    assert {
        (row.doc_id, row.license)
        for row in jobs.find_licenses(spark, corpus_dir).collect()
    } == expected
