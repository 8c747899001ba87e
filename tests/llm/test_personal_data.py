"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from plumbline.llm import jobs
from plumbline.llm.personal_data import estimate_reliabilities, fit_span_classifier
from plumbline.llm.personal_data_rules import FINDERS, LABELERS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda candidate: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda candidate: 12 <= len(extract_digits(candidate)) <= 19
        and passes_luhn(candidate),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def run(spark, texts, method="transform"):
    docs = make_documents_df(spark, texts)
    return sorted(getattr(fit_span_classifier(docs), method)(docs).collect())


def test_base_spans_match_reference_detectors_on_random_text(spark):
    fragments = "a@b.c @ . .. - _ + % x 😀 é +1 (555) 010-9999 4111111111111111 4111 1111 255 256 0007 1.2.3 9.9".split()
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, " ", " ", ".", "\n"], k=rng.randrange(40)))
        for _ in range(3000)
    ]
    texts += [
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8",
        "1.2.3.99999999999999999999999",
        "4111 1111-1111 1111 ",
    ]
    kinds = set()
    for row in run(spark, texts):
        assert [span[:3] for span in row.spans if span.base] == find_reference_spans(
            row.text
        ), row.text
        kinds |= {span.kind for span in row.spans if span.base}
    assert kinds == set(REFERENCE_DETECTORS)


def test_classifier_redacts_additional_spans_and_ignores_hard_negatives(spark):
    cases = {
        "Ask Maria Quenby today.": "Ask [NAME] today.",
        "we met Maria Quenby and Mr. Tovin Arlen": "we met [NAME] and Mr. [NAME]",
        "she lives at 12 Larch Hollow Road now": "she lives at [ADDRESS] now",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[CREDENTIAL]"',
        "ssn 123-45-6789, iban DE00 1234 5678 9012 3456 78.": "ssn [SSN], iban [IBAN].",
        "call (555) 010-9999": "call [PHONE]",
        "+1 (555) 010-9999 192.0.2.17 😀 jo@example.org": "[PHONE] [IP] 😀 [EMAIL]",
        "4111111111111111 4111111111111111": "[CARD] [CARD]",
        "4111111111111111@example.org": "[EMAIL]",
    }
    hard_negatives = [
        "commit 0123456789abcdef0123456789abcdef",
        "the General Public License in New York",
        "Maria Maria Maria Maria",
        "item 4111111111111112, version 300.1.2.3, ssn 000-12-3456",
        generate_text(0, 200),
    ]
    assert [row.text for row in run(spark, [*cases, *hard_negatives], "redact")] == [
        *cases.values(),
        *hard_negatives,
    ]


def test_expectation_maximization_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], size=(50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < accuracies, 1, -1)
        * (rng.random((50_000, 4)) < 0.7)
    )
    assert estimate_reliabilities(
        votes, np.ones(len(votes)), np.full(4, 0.8)
    ) == pytest.approx(accuracies, abs=0.02)


def test_labeler_contradicted_by_corpus_is_downweighted(spark):
    test_docs = make_documents_df(spark, ["near Maria Quenby"])
    assert fit_span_classifier(test_docs).transform(test_docs).first().spans
    model = fit_span_classifier(
        make_documents_df(spark, ["the release Maria Quenby2"] * 500)
    )
    assert (
        model.reliabilities[len(FINDERS) - 1, list(LABELERS).index("gazetteer")] < 0.2
    )
    assert not model.transform(test_docs).first().spans


def test_redact_handles_very_long_and_repetitive_texts(spark):
    long_prefixes = [
        "7" * 300_000,
        "7 " * 150_000,
        "a" * 300_000 + " @",
        "1." * 20_000,
        "+1" + " " * 300_000,
        "Ab" * 100_000,
    ]
    texts = [
        "é jo@example.org " * 20_000,
        "jo@example" + ".a" * 100_000,
        *(f"{prefix}; jo@example.org" for prefix in long_prefixes),
    ]
    many_emails, long_domain, *others = (
        row.text for row in run(spark, texts, "redact")
    )
    assert many_emails == "é [EMAIL] " * 20_000 and long_domain == "[EMAIL]"
    assert all(text.endswith("; [EMAIL]") for text in others)


def test_edge_case_rows_without_pii_are_unchanged(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, EDGE_CASE_TEXTS * 2, ids=[None, 1] * len(EDGE_CASE_TEXTS)
        )
    )
    model = fit_span_classifier(docs)
    assert model.redact(docs, length_col="n_chars").exceptAll(docs).isEmpty()
    assert [row.spans for row in model.transform(docs).collect()] == [[]] * 2 * len(
        EDGE_CASE_TEXTS
    )
    redacted = model.redact(
        with_conflicting_columns(make_documents_df(spark, ["jo@example.org"])),
        length_col="n_chars",
    ).first()
    assert (redacted.text, redacted.n_chars, redacted.found) == ("[EMAIL]", 7, "mine")
    assert fit_span_classifier(docs.limit(0)).transform(docs.limit(0)).collect() == []


def test_job_reports_base_spans_without_python_udfs_or_shuffle(spark, corpus_dir):
    result = jobs.find_personal_data(spark, corpus_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    rows_by_id = {row.doc_id: row for row in result.collect()}
    extra_kinds = set()
    for doc in read_parquet_rows(corpus_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], find_reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        extra_kinds |= {
            span.split(":")[0]
            for span in row.spans.split(",")
            if span and span not in serialized_spans
        }
    assert "credential" in extra_kinds and extra_kinds <= {
        "credential",
        "card",
        "phone",
    }
