from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import jobs, sql
from plumbline.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    Rule,
    ablate,
    apply_policy,
    compute_quality_metrics,
    measure_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    to_records,
    collect_rows,
)

SQL_CASES = [
    (jobs.judge_by_rules, sql.RULE_VERDICTS, "doc_id"),
    (jobs.ablate_rules, sql.RULE_ABLATION, "policy_version rule"),
]


def compute_text_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for j in range(3)
            }
        ),
        "dup_line_chars": sum(
            len(line) * (count - 1) for line, count in line_counts.items()
        ),
        "n_top_word": max(Counter(words).values(), default=0),
    }


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(st.text("aab  \n\n\r#é", max_size=40), max_size=5))
def test_text_metrics_match_brute_force(texts):
    for text, row in zip(
        texts, measure_texts(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert compute_text_metrics(text).items() <= row.items()


def test_handles_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 800_000) + "\nend\nend",
        "a b c a b c",
        "a b c a b c",
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    for row in collect_rows(compute_quality_metrics(docs_df)):
        assert compute_text_metrics(texts[row["doc_id"]]).items() <= row.items()
    verdicts_df = apply_policy(
        compute_quality_metrics(
            make_documents_df(spark, [None, "x", "x"], ids=[None, 1, 1])
        )
    )
    assert Counter((row.doc_id, row.kept) for row in verdicts_df.collect()) == {
        (None, False): 1,
        (1, False): 2,
    }
    assert compute_quality_metrics(docs_df.limit(0)).collect() == []
    assert {
        row.n_failed
        for row in ablate(
            compute_quality_metrics(docs_df.limit(0)), [BASE_POLICY]
        ).collect()
    } == {0}


def test_each_rule_sets_its_own_bit(spark):
    words = [f"w{first}{second}" for first in "abcdefghij" for second in "abcdefghij"]
    texts = [
        " ".join(words[:49]),
        " ".join(words[:26] + words[:74]),
        " ".join(word * 6 for word in words),
        " ".join(words) + "#" * 11,
        "\n".join(f"{word}\n{'menu' * 9}" for word in words[:20])
        + "\n"
        + " ".join(words[20:]),
        " ".join(words[:69] + [str(number) for number in range(100, 131)]),
        " ".join(words).upper(),
        " the ".join(words),
        " ".join(words[:50]),
        " ".join(words[:25] + words[:75]),
    ]
    metrics_df = compute_quality_metrics(make_documents_df(spark, texts)).orderBy(
        "doc_id"
    )
    assert [row.failed_rules for row in metrics_df.collect()] == [
        1 << bit for bit in range(len(RULES))
    ] + [0, 0]


def test_policies_and_ablations_need_only_stored_metrics(spark, corpus_dir, tmp_path):
    ablations = (
        jobs.ablate_rules(spark, corpus_dir, tmp_path)
        .filter("policy_version = 2")
        .collect()
    )
    metrics_df = spark.read.parquet(f"{tmp_path}/rule_ledger")
    assert [ablation.rule for ablation in ablations] == list(CURRENT_POLICY.rules)
    for ablation, rule in zip(ablations, RULES):
        ablated_policy = Policy(
            3, tuple(name for name in CURRENT_POLICY.rules if name != rule.name)
        )
        assert (
            apply_policy(metrics_df, ablated_policy).filter("kept").count()
            == ablation.n_kept + ablation.n_regained
        )
        assert metrics_df.filter(rule.fails).count() == ablation.n_failed


def test_supports_custom_rules(spark):
    rules = [Rule("undecided", "NULL"), Rule("single", "n_words = 1")]
    metrics_df = compute_quality_metrics(
        make_documents_df(spark, ["one", "one two"]), rules=rules
    )
    verdicts = (
        apply_policy(metrics_df, Policy(1, ("undecided", "single")), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in verdicts] == [(2, False), (0, True)]
    with pytest.raises(ValueError, match="unknown rules"):
        BASE_POLICY.mask(rules)


def test_job_computes_metrics_once_and_keeps_high_quality_documents(spark, corpus_dir):
    plan = get_physical_plan(
        apply_policy(
            compute_quality_metrics(
                spark.read.parquet(f"{corpus_dir}/documents.parquet")
            )
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(jobs.judge_by_rules(spark, corpus_dir))
    }
    for doc in read_parquet_rows(corpus_dir, "documents"):
        expected = compute_text_metrics(doc["text"])
        expected["base_failed"] = (
            expected["n_words"] < 50
            or 2 * expected["n_repeat_words"] > expected["n_words"]
        )
        assert expected.items() <= rows_by_id[doc["doc_id"]].items()
    for label in read_parquet_rows(corpus_dir, "labels"):
        assert rows_by_id[label["doc_id"]]["kept"] == (
            label["quality"] and not rows_by_id[label["doc_id"]]["base_failed"]
        )


@pytest.mark.parametrize("job, statement, key", SQL_CASES, ids=["verdicts", "ablation"])
def test_jobs_match_reference_sql(spark, corpus_dir, job, statement, key):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
    expected = connection.sql(statement)
    assert_rows_equal(
        job(spark, corpus_dir),
        to_records(" ".join(expected.columns), expected.fetchall()),
        key,
    )
