"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from plumbline.runtime import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    id label score kept spans size turn digest root fingerprint copies piece length ids row rank salt key0 text0 found
    likelihoods promising redacted repeated measured pieces n_words failed_rules sequence_id offset before matches part
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    " leading and trailing\n",
    "no break space\x1cstays\x85inside a word",
    "İstanbul ÄÖÜ ǅ ΣΑΣ é ́x 😀😀 𝒳 a\x00b",
    "quote ' backslash \\ percent % dollar $1",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    """Generate text with a heavy-tailed word frequency distribution, as in natural language."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru".split()
    ranks = (int(2000 ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def make_documents_df(spark, texts, ids=None, sources=None, partitions=3):
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def generate_numeric_texts(spark, n_docs, n_words, vocab_size):
    """Generate documents of random numeric tokens with a roughly uniform distribution."""
    tokens_expr = f"transform(sequence(1, {n_words}), i -> string(pmod(xxhash64(id, i), {vocab_size})))"
    return spark.range(0, n_docs, 1, 4).selectExpr(
        "id AS doc_id", f"array_join({tokens_expr}, ' ') AS text"
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
