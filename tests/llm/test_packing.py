import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumbline.llm import jobs
from plumbline.llm.packing import assemble_sequences, pack, plan_bins
from plumbline.llm.tokenizing import Vocabulary, tokenize_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def get_tokenizer_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_texts(texts, tokenizer_file="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def sequence_lengths(rows, capacity):
    """Return sorted sequence lengths, asserting that each sequence is contiguous and within capacity."""
    lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return sorted(lengths.values())


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_each_bin_is_maximally_filled_from_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for bin_contents, n_bins in plan_bins(Counter(lengths), 30):
        for _ in range(n_bins):
            subset_sums = {0}
            for length in remaining.elements():
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert bin_contents <= remaining and sum(bin_contents.elements()) == max(
                subset_sums
            )
            remaining -= bin_contents
    assert not remaining


def test_subset_sum_packing_outperforms_first_fit_decreasing(spark):
    pieces = spark.createDataFrame(
        [(length,) for length in (5, 4, 4, 3, 2, 2)], "length int"
    )
    assert sequence_lengths(pack(pieces, 10).collect(), 10) == [10, 10]


def test_pack_handles_skewed_piece_lengths(spark):
    pieces = spark.range(0, 30_000, 1, 7).selectExpr(
        "id", "if(id % 3 = 0, id % 64 + 1, 5) AS length"
    )
    rows = pack(pieces, 64).collect()
    assert sorted(row.id for row in rows) == list(range(30_000))
    assert (
        len(sequence_lengths(rows, 64)) <= 1.02 * sum(row.length for row in rows) / 64
    )


def test_pieces_with_invalid_length_are_kept_with_null_placement(spark):
    pieces = with_conflicting_columns(
        spark.createDataFrame([(None,), (0,), (-1,), (11,), (10,), (10,)], "tokens int")
    )
    packed = pack(pieces, 10, "tokens")
    assert (
        sorted(packed.columns) == sorted(pieces.columns)
        and packed.first()["odd.name"] == "mine"
    )
    placements = Counter(
        (row.tokens == 10, row.sequence_id, row.offset) for row in packed.collect()
    )
    assert placements == {(False, None, None): 4, (True, 0, 0): 1, (True, 1, 0): 1}
    assert (
        pack(jobs.tokenize_with_checksums(make_documents_df(spark, [])), 10).collect()
        == []
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_document_token_ids_round_trip_through_packed_sequences(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|>b don't 'll 1.5",
        "a " * 63,
        "a " * 64,
        generate_text(0, 30_000),
    ]
    vocabulary = Vocabulary(get_tokenizer_path(name), 1, by_word)
    packed = pack(
        tokenize_documents(
            with_conflicting_columns(make_documents_df(spark, texts)), vocabulary, 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) == 64 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert list(restored.values()) == encode_texts(texts, name)


def test_token_ids_match_reference_when_normalization_changes_word_length(spark):
    fragments = [
        "a",
        "Zu",
        "'s",
        "7",
        ".",
        "İ",
        "ß",
        "ΑΣ",
        "e\u0301",
        "\u0301",
        "\u0344",
        "\u1100\u1161",
        "😀",
        "\x00",
    ]
    fragments += ["<|endoftext|>", "\xa0", "\u2003", "\x85", "\n", " ", " ", " "]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    pieces = sorted(
        jobs.tokenize_with_checksums(make_documents_df(spark, texts)).collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in pieces] == encode_texts(
        texts
    )


def test_packs_documents_with_duplicate_or_null_ids(spark):
    rows = pack(
        jobs.tokenize_with_checksums(
            make_documents_df(spark, ["a b"] * 4, ids=[1, 1, None, None])
        ),
        6,
    ).collect()
    assert sequence_lengths(rows, 6) == [6, 6] and Counter(
        row.doc_id for row in rows
    ) == {1: 2, None: 2}


def test_job_packs_corpus_with_near_optimal_sequence_count(spark, corpus_dir):
    docs = read_parquet_rows(corpus_dir, "documents")
    rows = jobs.plan_sequences(spark, corpus_dir).collect()
    expected = [
        (doc["doc_id"], start // 4096, start, len(piece), zlib.crc32(piece.tobytes()))
        for doc, token_ids in zip(docs, encode_texts(doc["text"] for doc in docs))
        for start in range(0, len(token_ids), 4096)
        for piece in [np.array(token_ids[start : start + 4096], "<u4")]
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    lengths = sequence_lengths(rows, 4096)
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
