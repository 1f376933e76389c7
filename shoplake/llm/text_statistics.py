"""Character, word and repetition statistics for a batch of texts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplake.llm.columnar import (
    WordBatch,
    compute_histograms,
    group_indices,
    factorize_rows,
    utf8_bytes,
)

REPEAT_WINDOW = 8
_HASH_FACTOR = 6364136223846793005

# Whitespace that separates words, and symbols typical of markup and spam.
SEPARATORS = " \t\n\v\f\r"
MARKUP_SYMBOLS = "#*$%&|<>"

CHARACTER_CLASSES = (
    "separator",
    "markup",
    "upper",
    "letter",
    "digit",
    "punctuation",
    "symbol",
    "other",
)
SEPARATOR, MARKUP, UPPER, LETTER, DIGIT, PUNCTUATION, SYMBOL, OTHER = range(
    len(CHARACTER_CLASSES)
)

# Keyed by the first letter of the Unicode general category.
_CLASS_OF_CATEGORY = {
    "L": LETTER,
    "M": LETTER,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": SYMBOL,
}


def character_class(character: str) -> int:
    """Return the index of the character's class in `CHARACTER_CLASSES`."""
    if character in SEPARATORS:
        return SEPARATOR
    if character in MARKUP_SYMBOLS:
        return MARKUP
    category = unicodedata.category(character)
    return UPPER if category == "Lu" else _CLASS_OF_CATEGORY.get(category[0], OTHER)


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the code points in each text by character class."""
    code_points = np.frombuffer(
        utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    counts = np.bincount(code_points)
    classes = np.zeros(len(counts), np.uint8)
    classes[counts > 0] = [
        character_class(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    text_indices = group_indices(pc.utf8_length(texts).to_numpy())
    return compute_histograms(
        text_indices, classes[code_points], (len(texts), len(CHARACTER_CLASSES))
    )


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    non_blank_lines = (
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return np.array(
        [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
    )


def count_repeated_words(words: WordBatch, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Count the words in each text covered by an n-gram of `window` words that occurs more than once in that text.

    A cheap hash rules out most n-grams, and the remaining candidates are compared exactly.
    """
    text_indices = group_indices(words.counts)
    end_text_indices = text_indices[window - 1 :]
    hashes = end_text_indices.copy()
    for offset in range(window):
        hashes *= _HASH_FACTOR
        hashes += words.ids[offset:][: len(hashes)]
    ordered = np.sort(hashes)
    is_candidate = pc.is_in(
        hashes, pa.array(ordered[1:][ordered[1:] == ordered[:-1]])
    ).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(
        is_candidate & (text_indices[: len(hashes)] == end_text_indices)
    )
    ngram_ids = factorize_rows(
        iter(
            [
                text_indices[starts],
                *(words.ids[starts + offset] for offset in range(window)),
            ]
        )
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(text_indices), bool)
    for offset in range(window):
        covered[repeated_starts + offset] = True
    return np.bincount(text_indices[covered], minlength=len(words.counts))


def get_distinct_words(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word id) pairs in a batch as two arrays."""
    base = max(len(words.vocabulary), 1)
    codes = np.sort(group_indices(words.counts) * base + words.ids)
    return np.divmod(codes[np.diff(codes, prepend=-1) > 0], base)
