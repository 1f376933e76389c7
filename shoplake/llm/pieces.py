"""Tokenizes documents and splits those longer than a training sequence into chunks."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.columnar import (
    Columns,
    to_list_array,
    group_offsets,
    broadcast_with_code,
    map_batches,
    group_indices,
    positions_in_group,
    split_words,
    utf8_bytes,
)
from shoplake.llm.tables import text_or_empty

ID_TYPE = np.dtype("<i4")

# A worker resets its cache of encoded words at this size (about one million words).
MAX_CACHE_BYTES = 32 * 1024 * 1024

# Latin, Greek or Cyrillic letters, which remain letters after normalization, with optional trailing punctuation.
# The dotted capital I is excluded because its lowercase form ends in a combining mark.
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-џ]+)(?P<marks>[.,;:!?]*)$"

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, token_ids array<int>"


class WordTokenizer:
    """Caching wrapper for a `tokenizers` tokenizer that lowercases, drops whitespace and splits off punctuation.

    Such a tokenizer splits `Word,` into `word` and `,` regardless of context, so each part is encoded only once.
    """

    def __init__(self, path: str | Path):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._memo = self._encoded(pa.array([], pa.string()))
        sample = " It's 42\t\tWords,\r\n OR?!\vso\f. "
        if (
            self.encode(pa.array([sample]))[0].tolist()
            != self._tokenizer.encode(sample, add_special_tokens=False).ids
        ):
            raise ValueError(f"The tokenizer in {path} does not encode word by word")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        words = split_words(texts)
        letters, punctuation = pc.extract_regex(words.vocabulary, _PLAIN_WORD).flatten()
        stems = pc.coalesce(pc.ascii_lower(letters), words.vocabulary)
        encoded_parts = self._packed_ids(
            pa.concat_arrays([stems, punctuation.fill_null("")]).cast(pa.string())
        )
        encoded_words = pc.binary_join_element_wise(
            encoded_parts[: len(stems)], encoded_parts[len(stems) :], b""
        )
        packed, offsets = utf8_bytes(
            encoded_words.cast(pa.large_binary()).take(words.ids)
        )
        return (
            packed.view(ID_TYPE),
            offsets[group_offsets(words.counts)] // ID_TYPE.itemsize,
        )

    def _packed_ids(self, parts: pa.Array) -> pa.Array:
        hits = self._memo.filter(pc.is_in(self._memo["word"], parts))
        misses = self._encoded(
            parts.filter(pc.invert(pc.is_in(parts, hits["word"]))).unique()
        )
        retained = self._memo if self._memo.nbytes < MAX_CACHE_BYTES else hits
        self._memo, lookup = pa.concat_batches([retained, misses]), pa.concat_batches(
            [hits, misses]
        )
        return lookup["ids"].take(pc.index_in(parts, lookup["word"]))

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = (
            group_offsets(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
            )
            * ID_TYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(np.array(encoding.ids, ID_TYPE)),
        ]
        return pa.record_batch(
            {
                "word": words,
                "ids": pa.Array.from_buffers(pa.binary(), len(words), buffers),
            }
        )


def chunk_documents(
    docs: DataFrame, tokenizer: WordTokenizer, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split the ids into chunks.

    Returns (doc_id, piece, start, length, ids_crc32, token_ids). Only documents longer than `max_length` tokens are
    split, and only the last chunk can be shorter than that. `start` is the chunk's token offset in the document, and
    the checksum covers its ids as little-endian 32-bit integers. A null or empty text yields only `end_id`. Rows are
    processed independently, without deduplication; other columns are dropped.
    """
    broadcast_tokenizer = broadcast_with_code(docs.sparkSession, tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, doc_offsets = broadcast_tokenizer.value.encode(batch["text"])
        ids, doc_lengths = (
            np.insert(ids, doc_offsets[1:], end_id),
            np.diff(doc_offsets) + 1,
        )
        chunk_counts = -(-doc_lengths // max_length)
        doc_idx = group_indices(chunk_counts)
        chunk_idx = positions_in_group(chunk_counts)
        chunk_lengths = np.minimum(
            doc_lengths[doc_idx] - chunk_idx * max_length, max_length
        )
        chunk_offsets = group_offsets(chunk_lengths).tolist()
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx,
            "start": chunk_idx * max_length,
            "length": chunk_lengths,
            "ids_crc32": [
                zlib.crc32(ids[start:end])
                for start, end in zip(chunk_offsets, chunk_offsets[1:])
            ],
            "token_ids": to_list_array(ids, chunk_lengths),
        }

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty()).toDF(
        "doc_id", "text"
    )
    return map_batches(texts, _PIECE_SCHEMA, chunk_batch)
