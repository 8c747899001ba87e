import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from plumbline.llm import jobs
from plumbline.operators.joins import BROADCAST_CONFIG_KEY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_numeric_texts,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_mixing import expected_targets
from tests.llm.test_packing import encode_texts, sequence_lengths
from tests.llm.test_personal_data import find_reference_spans
from tests.llm.test_simhash import simhash, compute_component_labels
from tests.support.compare import collect_rows
from tests.support.shuffles import shuffle_files

JOBS = [
    jobs.find_licenses,
    jobs.score_toxicity,
    jobs.score_quality,
    jobs.judge_by_rules,
    jobs.plan_sequences,
    jobs.find_similar_vectors,
    jobs.find_personal_data,
    jobs.plan_source_mix,
    jobs.find_near_duplicates,
    corpus_pipeline.run,
]


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, tmp_path
):
    pieces = corpus_pipeline.run(spark, corpus_dir, tmp_path).collect()
    raw_docs = read_parquet_rows(corpus_dir, "documents")
    stage_outputs = [
        collect_rows(spark.read.parquet(f"{tmp_path}/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(output[0]) == list(raw_docs[0]) for output in stage_outputs)
    non_toxic, deduplicated, redacted = (
        {doc["doc_id"]: doc for doc in output} for output in stage_outputs[:3]
    )

    outcomes = Counter(
        (label["toxic"], label["doc_id"] in non_toxic)
        for label in read_parquet_rows(corpus_dir, "labels")
    )
    assert (
        outcomes[1, False] > 2 * outcomes[1, True]
        and outcomes[0, True] > 100 * outcomes[0, False]
    )

    assert set(deduplicated) == set(
        compute_component_labels(
            list(non_toxic), [simhash(doc["text"]) for doc in non_toxic.values()], 2
        )
    )

    assert redacted.keys() == deduplicated.keys() and any(
        find_reference_spans(doc["text"]) for doc in deduplicated.values()
    )
    assert not any(
        find_reference_spans(doc["text"]) or doc["n_chars"] != len(doc["text"])
        for doc in redacted.values()
    )
    assert all(
        redacted[doc_id] == doc
        for doc_id, doc in deduplicated.items()
        if not re.search("[0-9@]", doc["text"])
    )

    mixed = stage_outputs[3]
    source_sizes = Counter()
    sampled_words = Counter()
    for word_counts, docs in (
        (source_sizes, redacted.values()),
        (sampled_words, mixed),
    ):
        for doc in docs:
            word_counts[doc["source"]] += len(split_words(doc["text"]))
    assert all(doc == redacted[doc["doc_id"]] for doc in mixed)
    assert (
        sum(
            abs(sampled_words[source] - target)
            for source, target in expected_targets(source_sizes).items()
        )
        < 0.05 * source_sizes.total()
    )

    sequence_lengths(pieces, 4096)
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        doc["doc_id"] for doc in mixed
    )
    assert sum(row.length for row in pieces) == sum(
        map(len, encode_texts(doc["text"] for doc in mixed))
    )
    assert all(zlib.crc32(row.ids) == row.ids_crc32 for row in pieces)


def test_toxicity_stage_cleans_up_shuffle_files(spark, tmp_path, settings):
    settings(BROADCAST_CONFIG_KEY, 100_000)
    docs = generate_numeric_texts(spark, 400, 500, 20_000)
    docs.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    with shuffle_files(spark) as shuffle_stats:
        non_toxic = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
        assert non_toxic.collect()
    assert shuffle_stats.left < 0.1 * shuffle_stats.written


def test_cli_prints_row_count_for_every_stage(spark, tiny_dir, tmp_path, capsys):
    corpus_pipeline.main([tiny_dir, str(tmp_path)])
    table_paths = [tmp_path / name for name, _ in corpus_pipeline.STAGES]
    assert capsys.readouterr().out.splitlines() == [
        f"{path}: {len(pq.read_table(path)):,} rows" for path in table_paths
    ]


def test_cli_fails_fast_without_tokenizer_dir(tiny_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SystemExit):
        corpus_pipeline.main([tiny_dir, str(tmp_path)])
    assert "TOKENIZER_DIR" in capsys.readouterr().err and not list(tmp_path.iterdir())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_tables(
    spark, corpus_dir, name, stage
):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000)] * 2
    docs = with_conflicting_columns(
        make_documents_df(
            spark, texts, ids=[None, -1, -2, -3, -4] * 4, sources=[None, "web"] * 10
        )
    )
    result = stage(spark, docs, corpus_dir)
    rows = result.collect()
    assert (
        name == "packing"
        or result.dtypes == docs.dtypes
        and set(rows) <= set(docs.collect())
    )
    assert (
        len(rows)
        == {"toxicity": 20, "near_duplicates": 8, "personal_data": 20}.get(
            name, len(rows)
        )
        > 0
    )
    empty_result = stage(spark, docs.limit(0), corpus_dir)
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_handles_empty_files(spark, corpus_dir, tmp_path, job):
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}").empty_table(), tmp_path / name
        )
    assert job(spark, str(tmp_path)).collect() == []
