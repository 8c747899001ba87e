"""Near-duplicate document detection with SimHash.

Clustering scans the texts once and never shuffles them. Fingerprints are deduplicated before the trie join in
`hamming`, so any number of exact duplicates uses a single leaf. Dropping duplicates requires one more join, on id.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.conditions import quoted
from plumbline.functions.names import unique_column_name
from plumbline.llm.components import connected_components
from plumbline.llm.hamming import hamming_links
from plumbline.llm.words import apply_text_udf
from plumbline.operators.joins import adaptive_join, materialize_with_size
from plumbline.runtime import materialize

HASH_SEED = 42
SHINGLE_WORDS, MAX_BITS = 3, 2


def fingerprint(text_col: str = "text", shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash: each bit is set if it is set in over half of the XXH64 hashes of the text's shingles.

    Repeated shingles count each time. Words are split on ASCII whitespace, and only A to Z are lower-cased. A text
    with fewer than ``shingle_size`` words is treated as one shingle, and a text with no words has fingerprint 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_size, len(words))))),
        )
        hashes = np.frombuffer(
            b"".join([xxhash.xxh64_digest(shingle, HASH_SEED) for shingle in shingles]),
            np.uint8,
        )
        bits = np.unpackbits(hashes).reshape(-1, 64)
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(hash_text(text.as_buffer().to_pybytes()) for text in texts)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return apply_text_udf(hash_batch, text_col, "bigint")


def cluster_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_BITS,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts are duplicates of each other. Rows with null ids are
    clustered normally; a cluster with only null ids has a null ``component_id``. Texts are never truncated. Other
    columns are ignored, and empty input yields an empty DataFrame.
    """
    clusters_df = _assign_clusters(docs, id_col, text_col, shingle_size, max_distance)
    labelled_df = adaptive_join(
        clusters_df,
        clusters_df.groupBy("root").agg(F.min("id").alias("component_id")),
        ["root"],
    )
    return labelled_df.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_BITS,
) -> DataFrame:
    """Keep only the row with the smallest id in each `cluster_near_duplicates` cluster, preserving all columns.

    Null ids sort last. If several rows share both id and text, an arbitrary one is kept.
    """
    clusters_df = _assign_clusters(docs, id_col, text_col, shingle_size, max_distance)
    digest_col = unique_column_name("digest", docs)
    duplicate_col = unique_column_name("repeated", docs)
    distinct_df = clusters_df.groupBy("root", "id", "digest").agg(
        (F.count("*") > 1).alias("repeated")
    )
    first_row = F.expr(
        "min(struct(id IS NULL AS nameless, id, digest, repeated))"
    ).alias("first")
    canonical_keys = (
        distinct_df.groupBy("root")
        .agg(first_row)
        .select("first.id", "first.digest", "first.repeated")
    )
    canonical_keys = materialize_with_size(
        canonical_keys.toDF(id_col, digest_col, duplicate_col)
    )
    deduped_df = adaptive_join(
        docs.withColumn(digest_col, F.xxhash64(quoted(text_col))),
        canonical_keys,
        [id_col, digest_col],
        null_safe=True,
    )
    if not canonical_keys.table.filter(duplicate_col).isEmpty():
        deduped_df = deduped_df.filter(~F.col(duplicate_col)).union(
            deduped_df.filter(duplicate_col).dropDuplicates([id_col, digest_col])
        )
    return deduped_df.drop(digest_col, duplicate_col)


def _assign_clusters(
    docs: DataFrame, id_col: str, text_col: str, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's ``id``, exact-text ``digest``, ``fingerprint`` and its cluster's ``root`` fingerprint."""
    columns = [
        F.col(quoted(id_col)),
        F.xxhash64(quoted(text_col)),
        fingerprint(text_col, shingle_size),
    ]
    hashed_df = materialize(docs.select(*columns).toDF("id", "digest", "fingerprint"))
    edges_df = hamming_links(
        materialize(hashed_df.select("fingerprint").distinct()), max_distance
    )
    joined_df = adaptive_join(
        hashed_df,
        connected_components(edges_df).toDF("fingerprint", "root"),
        ["fingerprint"],
        "left",
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
