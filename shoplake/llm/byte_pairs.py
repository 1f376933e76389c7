"""Byte-level BPE tokenization with a backtracking encoder, and the matching decoder.

A token sequence equals the result of rank-ordered merging if and only if every adjacent pair is compatible,
meaning that running BPE on the pair's bytes alone yields the same two tokens. The encoder therefore never merges
the full text. It greedily takes the longest token at each position and backtracks to shorter ones when a pair is
incompatible. Only one compatible sequence reaches any position, so each is visited once and encoding takes
linear time.
"""

import base64
from collections.abc import Callable, Hashable, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.columnar import (
    Columns,
    to_list_array,
    broadcast_with_code,
    with_computed_columns,
)
from shoplake.llm.tables import text_or_empty

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<i4")

MAX_CACHE_ENTRIES = 1 << 18
MAX_CACHE_KEY_LENGTH = 48

_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


class _BoundedCache(dict):
    """Memoizes a function for short keys, evicting all entries when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: Hashable):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self._function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class BytePairCodec:
    """BPE encoder and decoder for a byte-level vocabulary whose token IDs are their merge ranks.

    Bytes are represented internally as Latin-1 strings, because the Aho-Corasick automaton matches text.
    """

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self.size = max(ranks.values()) + 1
        self._splitter = regex.compile(split_pattern)
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            [id_to_token.get(rank, _UNKNOWN_TOKEN) for rank in range(self.size + 1)],
            pa.binary(),
        )
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._compatible = _BoundedCache(self._survives_merging)
        self._packed_ids = _BoundedCache(self._encode_piece)

    @classmethod
    def from_file(
        cls, path: str | Path, split_pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a codec from a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs. Each match of the split pattern is encoded independently."""
        return np.frombuffer(
            b"".join(map(self._packed_ids.__getitem__, self._splitter.findall(text))),
            ID_TYPE,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < self.size), ids, self.size)
        )
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pc.binary_join(to_list_array(tokens, counts), b"")

    def _encode_piece(self, piece: str) -> bytes:
        latin1_text = piece.encode().decode("latin-1")
        tokens = (
            [latin1_text]
            if latin1_text in self._ranks
            else self._backtrack(latin1_text)
        )
        return np.array([self._ranks[token] for token in tokens], ID_TYPE).tobytes()

    def _backtrack(self, latin1_text: str) -> list[str]:
        longest_matches = [""] * (len(latin1_text) + 1)
        for end, match in self._automaton.iter(latin1_text):
            longest_matches[end + 1 - len(match)] = match
        tokens = []
        position = 0
        candidate = longest_matches[0]
        while position < len(latin1_text):
            if not candidate:
                last_token = tokens.pop()
                position = position - len(last_token)
                candidate = last_token[:-1]
            elif candidate in self._ranks and (
                not tokens or self._compatible[tokens[-1], candidate]
            ):
                tokens.append(candidate)
                position += len(candidate)
                candidate = longest_matches[position]
            else:
                candidate = candidate[:-1]
        return tokens

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE on the pair's bytes (lowest rank first, then leftmost) yields the same two tokens."""
        parts = list("".join(pair))
        ranks = [
            self._ranks.get(left + right, self.size)
            for left, right in zip(parts, parts[1:])
        ]
        while ranks and (min_rank := min(ranks)) < self.size:
            merge_index = ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del ranks[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
                ranks[i] = self._ranks.get(parts[i] + parts[i + 1], self.size)
        return tuple(parts) == pair


def with_token_ids(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize the full `text` into a `token_ids` column, replacing any existing column of that name.

    Null or empty text yields an empty array, and special tokens are treated as ordinary text. Every row is encoded
    in its own partition, with no shuffle or deduplication. Only the vocabulary is broadcast.
    """
    broadcast_codec = broadcast_with_code(docs.sparkSession, codec)

    def encode_batch(texts: pa.Array) -> Columns:
        return {
            "token_ids": [
                broadcast_codec.value.encode(text) for text in texts.to_pylist()
            ]
        }

    return with_computed_columns(
        docs, text_or_empty(), "token_ids array<int>", encode_batch
    )


def with_decoded_bytes(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, replacing any existing column of that name.

    The output is binary because a token sequence may end mid-character. A null list decodes to empty bytes, and a
    null or unknown ID decodes to U+FFFD.
    """
    broadcast_codec = broadcast_with_code(df.sparkSession, codec)
    return with_computed_columns(
        df,
        F.col("token_ids"),
        "decoded binary",
        lambda ids: {"decoded": broadcast_codec.value.decode(ids)},
    )
