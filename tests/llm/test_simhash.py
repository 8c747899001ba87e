import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from plumbline.llm import jobs
from plumbline.llm.components import connected_components
from plumbline.llm.hamming import find_close_leaf_pairs, hamming_links
from plumbline.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from plumbline.operators.joins import BROADCAST_CONFIG_KEY
from plumbline.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)


def simhash(text):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_component_labels(node_ids, fingerprints, max_bits):
    values = np.array(fingerprints, np.uint64)
    labels = np.array(node_ids)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_bits
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


def generate_clustered_fingerprints(seed):
    """Generate random fingerprints, chains of 1-3 bit flips at any position, and a dense cluster varying only in the low bits."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(900):
        values.append(
            rng.choice(values[-40:])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return np.unique(
        np.array(
            values + [values[5] ^ rng.getrandbits(15) for _ in range(300)], np.uint64
        )
    )


@pytest.mark.parametrize("budget", [0, 1, 2, 3])
@pytest.mark.parametrize("nodes", [[1], [1, 2]])
def test_traversal_finds_each_close_leaf_pair_once(nodes, budget):
    suffixes = generate_clustered_fingerprints(budget) >> 4
    leaves = np.unique(
        np.concatenate([suffixes[::node] | node << 60 for node in nodes])
    )
    is_close = np.triu(np.bitwise_count((leaves[:, None] ^ leaves) << 4) <= budget, 1)
    expected = np.argwhere(
        is_close & ((leaves[:, None] >> 60 != leaves >> 60) == (len(nodes) == 2))
    ).tolist()
    assert (
        sorted(
            list(pair)
            for block in find_close_leaf_pairs(leaves, 4, budget)
            for pair in zip(*block)
        )
        == expected
    )


@pytest.mark.parametrize("max_bits, subtree_leaves", [(2, 40), (1, 100), (3, 10_000)])
def test_hamming_join_preserves_components_at_any_traversal_depth(
    spark, max_bits, subtree_leaves
):
    fingerprints = generate_clustered_fingerprints(0)
    node_ids = fingerprints.view(np.int64).tolist()
    fingerprints_df = create_small_df(
        spark, [(node_id,) for node_id in node_ids], "fingerprint bigint"
    ).repartition(3)
    roots = dict(
        connected_components(
            hamming_links(fingerprints_df, max_bits, subtree_leaves)
        ).collect()
    )
    assert [
        roots.get(node_id, node_id) for node_id in node_ids
    ] == compute_component_labels(node_ids, fingerprints, max_bits)


def test_connected_components_of_long_path_and_large_star_graphs(spark, settings):
    settings(BROADCAST_CONFIG_KEY, 4000)
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((9000, leaf) for leaf in range(1000, 4000)),
        (500, 500),
        (501, None),
    ]
    roots = dict(
        connected_components(
            create_small_df(spark, edges, "a bigint, b bigint").repartition(3)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [9000, *range(1001, 4000)], 1000
    )


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = generate_text(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "äöü",
        "ÄÖÜ",
        long_text,
        long_text + " postscript",
        long_text + " a b c" * 200_000,
    ]
    rows = sorted(
        cluster_near_duplicates(
            with_conflicting_columns(make_documents_df(spark, texts))
        ).collect()
    )
    expected = [simhash(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in rows] == expected
    assert [row.component_id for row in rows] == compute_component_labels(
        range(len(texts)), expected, 2
    )
    assert [row.component_id for row in rows[-6:]] == [4, 10, 11, 12, 12, 14]


def test_deduplication_keeps_one_row_per_cluster(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [(None, a), (1, b), (1, b), (1, c), (None, d), (None, d), (3, None), (4, "")]
    rows += [(i, a) for i in range(10, 2000)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [text for _, text in rows], ids=[i for i, _ in rows])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(10, a), (1, b), (1, c), (None, d), (3, None)]
    )
    assert (
        drop_near_duplicates(docs_df.limit(0)).collect()
        == cluster_near_duplicates(docs_df.limit(0)).collect()
        == []
    )


def test_job_matches_brute_force(spark, corpus_dir):
    docs = read_parquet_rows(corpus_dir, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [simhash(doc["text"]) for doc in docs]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        compute_component_labels(ids, fingerprints, 2),
    )
    assert sorted(jobs.find_near_duplicates(spark, corpus_dir).collect()) == sorted(
        expected
    )
