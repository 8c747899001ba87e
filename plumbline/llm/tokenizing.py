"""Tokenize documents and split their token ids into chunks that fit a training sequence."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from plumbline.functions.conditions import quoted
from plumbline.llm.expressions import text_or_empty
from plumbline.llm.words import portions, split_words
from plumbline.runtime import to_arrow_batch, arrow_schema

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 64 << 20
# Each batch slice scans the whole word cache once, so slices are larger here than elsewhere.
BATCH_MAX_BYTES = 6 << 20
WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """The driver-local path of a ``tokenizers`` file, and the end-of-document token id.

    Set ``drops_white_space`` for a tokenizer that splits on whitespace and discards it. A text's token ids are then
    the concatenation of its words' ids, so each distinct word is encoded only once, which is several times faster.
    """

    path: str
    end_id: int
    drops_white_space: bool = False


def tokenize_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per token chunk: the id, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Only documents longer than ``max_tokens`` are split, into full chunks and a remainder. A null or empty text yields
    one chunk containing the end-of-document id. Every row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored, and empty input yields no chunks.
    """
    # Python workers reuse broadcast values across tasks, so the tokenizer and word cache stored here are reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(vocabulary.path).read_text("utf-8")}
    )
    texts_df = docs.selectExpr(
        f"{quoted(id_col)} AS id", f"{text_or_empty(text_col)} AS text"
    )
    schema_ddl = f"{texts_df.select('id').schema.toNullable().toDDL()}, piece int, start bigint, length bigint, ids binary"
    schema = arrow_schema(schema_ddl)
    end_token = np.array([vocabulary.end_id], TOKEN_ID_DTYPE)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(state["definition"])
        encode = (
            state["encoder"].by_word
            if vocabulary.drops_white_space
            else state["encoder"].by_text
        )
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in portions(batch["text"], BATCH_MAX_BYTES)
        ):
            documents = zip(
                rows["id"].to_pylist(),
                (np.append(token_ids, end_token) for token_ids in encode(rows["text"])),
            )
            yield to_arrow_batch(
                (
                    chunk
                    for document in documents
                    for chunk in _chunk_token_ids(*document, max_tokens)
                ),
                schema,
            )
            pa.default_memory_pool().release_unused()

    return texts_df.mapInArrow(tokenize_batches, schema_ddl).withColumnRenamed(
        "id", id_col
    )


def _chunk_token_ids(
    doc_id: object, token_ids: np.ndarray, max_tokens: int
) -> Iterator[tuple]:
    for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
        chunk = token_ids[start : start + max_tokens]
        yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


class _CachingEncoder:
    """A tokenizer that caches about `MAX_CACHE_BYTES` of the first words it sees, which include the frequent ones."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.chunked_array([], pa.string())
        self.ids = pa.chunked_array([], pa.list_(pa.uint32()))

    def by_text(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (
            np.array(
                self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                TOKEN_ID_DTYPE,
            )
            for text in texts
        )

    def by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(texts)
        token_ids, text_indices = words.expand(
            self._look_up(words.distinct.cast(pa.string()))
        )
        return (
            token_ids[start:stop]
            for start, stop in pairwise(
                np.searchsorted(text_indices, np.arange(len(texts) + 1))
            )
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self.words, words)
        cache_hits = word_indices.drop_null().to_numpy()
        cache_misses = np.flatnonzero(
            np.bincount(cache_hits, minlength=len(words)) == 0
        )
        new_words = words.take(cache_misses)
        new_ids = [
            self._encode(new_words[i : i + WORDS_PER_CALL])
            for i in range(0, len(cache_misses), WORDS_PER_CALL)
        ]
        token_ids = pa.concat_arrays(
            [
                pa.array([], self.ids.type),
                *self.ids.filter(word_indices.is_valid()).chunks,
                *new_ids,
            ]
        )
        if new_ids and self.words.nbytes + self.ids.nbytes < MAX_CACHE_BYTES:
            self.words = pa.chunked_array([*self.words.chunks, new_words])
            self.ids = pa.chunked_array([*self.ids.chunks, pa.concat_arrays(new_ids)])
        return token_ids.take(np.argsort(np.append(cache_hits, cache_misses)))

    def _encode(self, words: pa.Array) -> pa.ListArray:
        # Encoding one joined string is cheaper than encoding each word. Tokens are mapped to words by start offset.
        encoding = self.tokenizer.encode(
            " ".join(words.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        word_starts = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy() + 1))
        offsets = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))
