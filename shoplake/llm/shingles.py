"""Builds word shingle sets for a batch of texts, as hashes for indexing and as exact ids for verification.

Words are delimited by ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle width yields a single
shingle of all its words, and a text with no words yields none.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoplake.llm.columnar import (
    WordBatch,
    group_offsets,
    group_indices,
    positions_in_group,
    split_words,
    factorize_rows,
)

# Number of shingles a task processes in each matrix multiplication.
SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingles of each text concatenated in `members`, with the set sizes in `sizes`."""

    members: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set. Equal sets have equal hashes."""
        offsets = group_offsets(self.sizes).tolist()
        return [
            xxhash.xxh3_128_digest(self.members[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_hashed_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Encode shingles as 64-bit hashes that are stable across batches."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.append(
        np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64), np.uint64(0)
    )
    counts = _count_shingles(words, width)
    hashes = np.zeros(counts.sum(), np.uint64)
    for column in _iter_word_columns(words, counts, width):
        hashes ^= hashes >> 29
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[column]
    return _to_shingle_sets(splitmix64(hashes), counts)


def build_exact_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Encode shingles as collision-free, zero-based ids that are valid only within this batch."""
    words = split_words(pc.ascii_lower(texts))
    counts = _count_shingles(words, width)
    return _to_shingle_sets(
        factorize_rows(_iter_word_columns(words, counts, width)), counts
    )


def _count_shingles(words: WordBatch, width: int) -> np.ndarray:
    return np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))


def _iter_word_columns(
    words: WordBatch, counts: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the word ids of all shingles, one array per word position. Short texts are padded with a sentinel id."""
    padded = np.insert(
        words.ids,
        np.repeat(group_offsets(words.counts)[1:], width - 1),
        len(words.vocabulary),
    )
    starts = np.repeat(
        group_offsets(words.counts + width - 1)[:-1], counts
    ) + positions_in_group(counts)
    return (padded[position:][starts] for position in range(width))


def _to_shingle_sets(values: np.ndarray, counts: np.ndarray) -> ShingleSets:
    offsets = group_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return ShingleSets(values[is_first], np.diff(group_offsets(is_first)[offsets]))


def compute_intersection_sizes(
    sets: ShingleSets, left: slice, right: slice
) -> np.ndarray:
    """Return the pairwise intersection sizes between the exact shingle sets in `left` and `right`.

    Shingles that occur in only one set are skipped, so the entry for a set paired with itself is not meaningful.
    """
    is_shared = np.bincount(sets.members) > 1
    shared_mask = is_shared[sets.members]
    rows = group_indices(sets.sizes)[shared_mask]
    columns = group_offsets(is_shared)[sets.members[shared_mask]]
    order = np.argsort(columns, kind="stable")
    splits = np.searchsorted(
        columns[order],
        np.arange(SHINGLES_PER_PRODUCT, is_shared.sum(), SHINGLES_PER_PRODUCT),
    )
    intersection_sizes = np.zeros(
        (len(sets.sizes[left]), len(sets.sizes[right])), np.int32
    )
    for block in np.split(order, splits):
        incidence = np.zeros((len(sets.sizes), SHINGLES_PER_PRODUCT), np.float32)
        incidence[rows[block], columns[block] % SHINGLES_PER_PRODUCT] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int32)
    return intersection_sizes
