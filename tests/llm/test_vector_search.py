import math

import numpy as np
import pytest

from plumbline.llm import jobs, vector_search
from plumbline.llm.projection_trees import Forest
from plumbline.llm.vector_search import build_index
from plumbline.runtime import create_small_df
from tests.llm.corpus import read_parquet_rows, with_conflicting_columns


def table(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def validate_and_compute_recall(rows, vectors, query_ids):
    """Validate ranks and scores, then return recall@5 against the exact nearest neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted((row.query_id, row.rank) for row in rows) == [
        (i, rank) for i in query_ids for rank in range(1, 6)
    ]
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(
        row.score
        == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-14
        )
        for row in rows
    )
    exact_neighbours = {
        i: [j for j in np.argsort(-unit_vectors @ unit_vectors[i])[:6] if j != i][:5]
        for i in query_ids
    }
    return np.mean([row.vec_id in exact_neighbours[row.query_id] for row in rows])


def test_forest_visits_each_leaf_once_starting_with_query_leaves():
    sample = np.random.default_rng(0).normal(size=(256, 6))
    forest = Forest.fit(sample, trees=3, depth=4, seed=1)
    assert np.bincount(forest.leaves(sample).ravel()).tolist() == [16] * 48
    visit_order = list(forest.visit(sample[0]))
    assert visit_order[:3] == forest.leaves(sample)[0].tolist() and sorted(
        visit_order
    ) == list(range(48))


def test_job_meets_recall_target(spark, large_corpus_dir):
    rows = sorted(
        read_parquet_rows(large_corpus_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            jobs.find_similar_vectors(spark, large_corpus_dir).collect(),
            vectors,
            range(0, len(rows), 50),
        )
        >= 0.9
    )


@pytest.mark.parametrize("spread", [0.1, 10.0])
def test_recall_holds_for_out_of_sample_queries_and_rows(spark, spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 24))[
        rng.integers(200, size=6000)
    ] + spread * rng.normal(size=(6000, 24))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, sample_rows=1000)
    assert index.rows.filter("size(leaves) = 8").count() == 6000
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = index.search(queries_df, 5, trial_queries=100)
    assert (
        index.recall_of(result_df, queries_df, 5, 600)
        == validate_and_compute_recall(result_df.collect(), vectors, range(0, 6000, 10))
        >= 0.9
    )


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 9))
    vectors[1000:] = vectors[-1]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    counts = (
        build_index(vectors_df)
        .search(vectors_df.filter("vec_id >= 1000"), 2)
        .groupBy("rank", "vec_id")
        .count()
        .collect()
    )
    assert sorted(counts) == [
        (1, 1000, 2999),
        (1, 1001, 1),
        (2, 1001, 2998),
        (2, 1002, 2),
    ]


def test_oversized_leaf_is_fully_searched_in_blocks(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(900, 9))
    vectors[600:] = vectors[-1] * 2.0 ** np.arange(300)[:, None]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, trees=2)
    baseline = sorted(index.search(vectors_df, 5).collect())
    assert [row.vec_id for row in baseline[-5:]] == [600, 601, 602, 603, 604]
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 400)
    monkeypatch.setattr(vector_search, "STEP_VALUES", 300)
    assert sorted(index.search(vectors_df, 5).collect()) == baseline


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    valid_vector_rows = [
        (10, [1e300, 0.0]),
        (11, [1e-300, 1e-300]),
        (12, [-2.0]),
        (12, [-2.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_vector_rows])
    )
    results = sorted(build_index(vectors_df).search(vectors_df, 5).collect())
    assert [row[:3] for row in results] == [
        (10, 1, 11),
        (10, 2, 12),
        (11, 1, 10),
        (11, 2, 12),
        (12, 1, 11),
        (12, 2, 10),
    ]
    assert [row.score for row in results[:2]] == pytest.approx([0.5**0.5, -1])


@pytest.mark.parametrize("indexed, asked", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_search_returns_empty_result_without_other_vectors(spark, indexed, asked):
    vectors_df = table(spark, [(0, [1.0, 2.0])])
    result_df = build_index(vectors_df.limit(indexed)).search(
        vectors_df.limit(asked), 5
    )
    assert result_df.collect() == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
