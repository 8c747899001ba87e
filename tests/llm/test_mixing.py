import heapq
import random
import re
from collections import Counter

import pytest

from plumbline.llm import jobs
from plumbline.llm.mixing import MixConfig, allocate_blocks, mix_documents, plan_mix
from plumbline.operators.joins import BROADCAST_CONFIG_KEY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import get_physical_plan


def expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        remaining_words = sum(source_sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_words * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            capped_targets := {
                source: 3 * source_sizes[source]
                for source in uncapped_weights
                if shares[source] > 3 * source_sizes[source]
            }
        ):
            return targets | shares
        targets |= capped_targets


def assert_mix_matches_targets(rows, texts):
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows:
        assert (
            row.size == len(split_words(texts[row.doc_id]))
            and 0 <= row.taken <= 3 * row.size
        )
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = expected_targets(source_sizes)
    assert len(rows) == len(texts)
    assert all(
        (row.source_size, row.target)
        == (source_sizes[row.source], pytest.approx(targets[row.source]))
        for row in rows
    )
    assert all(
        abs(sampled_words[source] - target) <= jobs.MIX_CONFIG.block_words
        for source, target in targets.items()
    )


@pytest.mark.parametrize(
    "targets", [[53.0, 24.0, 23.0], [15.0] * 7, [0.0, 1.5, 998.5, 4.0, 4.0], [3.0] * 40]
)
def test_blocks_are_allocated_by_highest_quotient(spark, targets):
    blocks = [0] * len(targets)
    heap = [(-target, index) for index, target in enumerate(targets)]
    heapq.heapify(heap)
    for _ in range(round(sum(targets) / 10)):
        index = heapq.heappop(heap)[1]
        blocks[index] += 1
        heapq.heappush(heap, (-targets[index] / (2 * blocks[index] + 1), index))
    sources = spark.createDataFrame(
        list(enumerate(targets)), "number bigint, target double"
    )
    assert [
        row.blocks for row in sorted(allocate_blocks(sources, 10).collect())
    ] == blocks


def test_job_meets_targets_without_python_udfs(spark, corpus_dir):
    result = jobs.plan_source_mix(spark, corpus_dir)
    assert not re.search("Python|Arrow", get_physical_plan(result))
    assert_mix_matches_targets(
        result.collect(),
        {
            doc["doc_id"]: doc["text"]
            for doc in read_parquet_rows(corpus_dir, "documents")
        },
    )


def test_mix_handles_skewed_and_edge_case_sources_regardless_of_partitioning(
    spark, settings
):
    rng = random.Random(0)
    sources = (
        ["hot"] * 2000
        + rng.choices(["Z", "a", "é", "～", "😀", "", None], k=200)
        + ["blank"] * 3
    )
    texts = [generate_text(i, rng.randrange(60)) for i in range(2193)] + [
        generate_text(0, 100_000),
        *reversed(EDGE_CASE_TEXTS),
    ]
    rows = sorted(
        plan_mix(
            with_conflicting_columns(make_documents_df(spark, texts, sources=sources)),
            jobs.MIX_CONFIG,
        ).collect()
    )
    assert_mix_matches_targets(rows, texts)
    assert (
        sum(
            row.taken % row.size > 0 for row in rows if row.size and row.source == "hot"
        )
        <= 2 * 8
    )
    settings(BROADCAST_CONFIG_KEY, 10)
    assert (
        sorted(
            plan_mix(
                make_documents_df(spark, texts, sources=sources, partitions=7),
                jobs.MIX_CONFIG,
            ).collect()
        )
        == rows
    )


def test_samples_whole_documents_by_source_weight_and_seed(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            ["a b c d"] * 400,
            sources=["rare"] * 20 + ["web"] * 360 + [None] * 20,
        )
    )
    mixes = [
        mix_documents(docs, MixConfig({"rare": 1, "web": 1}, seed=seed))
        for seed in (1, 2)
    ]
    first, second = (mix.collect() for mix in mixes)
    assert mixes[0].columns == docs.columns and set(first) <= set(docs.collect())
    assert Counter(row.source for row in first) == {"rare": 60, "web": 340}
    assert {row.doc_id for row in first} != {row.doc_id for row in second}


def test_mix_keeps_documents_with_duplicate_or_null_ids(spark):
    docs = make_documents_df(spark, ["a b c d"] * 8, ids=[1] * 4 + [None] * 4)
    assert [row.taken for row in plan_mix(docs, jobs.MIX_CONFIG).collect()] == [4] * 8
    assert Counter(
        row.doc_id for row in mix_documents(docs, jobs.MIX_CONFIG).collect()
    ) == {1: 4, None: 4}


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_samples_nothing_from_empty_or_blank_input(spark, texts):
    assert [
        row[1:5]
        for row in plan_mix(make_documents_df(spark, texts), jobs.MIX_CONFIG).collect()
    ] == [(0, 0, 0, 0)] * len(texts)


def test_mix_config_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixConfig([1, -1])
