"""Vectorized word tokenization with Arrow and NumPy arrays. Only distinct words are processed in Python."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.expressions import text_or_empty

BATCH_MAX_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6_000_000


class Tokens(NamedTuple):
    """The flattened token values of a batch of texts, in order, and the index of each token's source text."""

    values: np.ndarray
    owners: np.ndarray

    def before(self, offset: int) -> np.ndarray:
        """Lag the values by ``offset`` tokens within each text, padding with 0."""
        lagged = np.zeros_like(self.values)
        lagged[offset:] = np.where(
            self.owners[offset:] == self.owners[:-offset], self.values[:-offset], 0
        )
        return lagged


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the distinct words, plus each occurrence's dictionary index and source text index."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    def spellings(self) -> list[str]:
        """Return the distinct words as Python strings."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def expand(self, word_tokens: pa.ListArray) -> Tokens:
        """Replace each word with its token values from ``word_tokens``."""
        token_lists = word_tokens.take(self.codes)
        return Tokens(
            token_lists.flatten().to_numpy(),
            np.repeat(self.owners, token_lists.value_lengths().to_numpy()),
        )


def encode_parts(parts: pa.ListArray) -> EncodedWords:
    """Dictionary-encode the parts of split texts, dropping those that are empty or only ASCII whitespace."""
    encoded = pc.dictionary_encode(parts.flatten())
    codes = encoded.indices.to_numpy()
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[codes]
    text_idx = np.repeat(
        np.arange(len(parts), dtype=np.int32), parts.value_lengths().to_numpy()
    )
    return EncodedWords(encoded.dictionary, codes[non_blank], text_idx[non_blank])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return encode_parts(pc.ascii_split_whitespace(texts))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about `BATCH_BYTES`, unless the session already sets a limit.

    By default, text batches grow to ten times that size, and each task keeps several off-heap copies of a batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def portions(texts: pa.Array, batch_bytes: int = BATCH_MAX_BYTES) -> Iterator[slice]:
    """Return slices that group whole texts into batches of about ``batch_bytes``, to bound a task's working memory."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // batch_bytes
    bounds = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text_col: str,
    data_type: str,
    batch_bytes: int = BATCH_MAX_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one batch of about ``batch_bytes`` at a time."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = []
        for batch_slice in portions(texts, batch_bytes):
            results.append(func(texts[batch_slice]))
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_batches, data_type)(F.expr(text_or_empty(text_col)))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)
