"""License detection using a positional index of rare words.

The first pass computes the document frequency of each template word. The second pass searches each text for
the template words with the highest inverse document frequency (IDF). Each hit gives a candidate start position
for a template. Candidates are scored by matching the remaining words at their relative positions, then checked
for the template's key phrases. Texts are never shuffled, and the index size depends only on the templates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.columnar import (
    Columns,
    WordBatch,
    group_offsets,
    map_batches,
    group_indices,
    split_plain_words,
    with_computed_columns,
)
from shoplake.llm.license_templates import (
    FAMILY_PHRASES,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)
from shoplake.llm.tables import text_or_empty

_SCAN_SCHEMA = """
    n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>,
    notices array<struct<label: string, start: bigint, score: double>>
"""


@dataclass(frozen=True)
class IndexedTemplate:
    """A template encoded as word IDs, with normalized IDF `weights` and its rarest words' positions as `anchors`."""

    label: str
    words: np.ndarray
    weights: np.ndarray
    anchors: np.ndarray
    key_phrases: list[np.ndarray]


@dataclass(frozen=True)
class LicenseIndex:
    """Templates and family phrases with a shared `vocabulary`. See `build_license_index` for `min_score` and `slack`."""

    vocabulary: list[str]
    templates: list[IndexedTemplate]
    families: list[tuple[str, np.ndarray]]
    min_score: float
    slack: int


def build_license_index(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    families: Mapping[str, str] = FAMILY_PHRASES,
    min_score: float = 0.75,
    slack: int = 3,
) -> LicenseIndex:
    """Weight template words by their IDF in `docs` and index the rarest as anchors.

    A match must cover at least `min_score` of a template's weight, with each word within `slack` words of its
    expected position. The anchors' total weight exceeds `1 - min_score`, so every match contains at least one.
    """
    source_texts = [
        *families,
        *(
            text
            for template in templates
            for text in (template.text, *template.key_phrases)
        ),
    ]
    vocabulary = split_plain_words(
        pa.array(source_texts, pa.string())
    ).vocabulary.to_pylist()
    idf = _compute_idf(docs, vocabulary)

    def encode_words(text: str) -> np.ndarray:
        ids = split_plain_words(pa.array([text])).looked_up(vocabulary)
        if not len(ids):
            raise ValueError(f"A template or phrase needs a word: {text!r}")
        return ids.astype(np.int64)

    def index_template(template: LicenseTemplate) -> IndexedTemplate:
        word_ids = encode_words(template.text)
        weights = idf[word_ids] / idf[word_ids].sum()
        rarest_first = np.argsort(-weights, kind="stable")
        anchors = rarest_first[
            : np.searchsorted(np.cumsum(weights[rarest_first]), 1 - min_score + 1e-6)
            + 1
        ]
        return IndexedTemplate(
            template.label,
            word_ids,
            weights,
            anchors,
            [*map(encode_words, template.key_phrases)],
        )

    family_phrases = [
        (label, encode_words(phrase)) for phrase, label in families.items()
    ]
    return LicenseIndex(
        vocabulary, [*map(index_template, templates)], family_phrases, min_score, slack
    )


def _compute_idf(docs: DataFrame, vocabulary: list[str]) -> np.ndarray:
    vocab_size = len(vocabulary)

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        postings = _Postings(split_plain_words(batch["text"]), vocabulary)
        return {
            "word": np.arange(vocab_size + 1),
            "texts": np.append(postings.texts_per_word(), batch.num_rows),
        }

    batch_counts_df = map_batches(
        docs.select(text_or_empty().alias("text")),
        "word int, texts bigint",
        count_doc_frequencies,
    )
    doc_counts = np.zeros(vocab_size + 1)
    for word_id, total in batch_counts_df.groupBy("word").sum("texts").collect():
        doc_counts[word_id] = total
    return 1 + np.log((1 + doc_counts[vocab_size]) / (1 + doc_counts[:vocab_size]))


class _Postings:
    """Positional inverted index of the vocabulary words in a batch. Positions are batch-wide, not per text."""

    def __init__(self, words: WordBatch, vocabulary: list[str]):
        self.owners = group_indices(words.counts)
        self.bounds = group_offsets(words.counts)
        self._ids = words.looked_up(vocabulary)
        vocab_positions = np.flatnonzero(self._ids < len(vocabulary))
        positions_by_word = vocab_positions[
            np.argsort(self._ids[vocab_positions], kind="stable")
        ]
        self.of_word = np.split(
            positions_by_word,
            np.cumsum(
                np.bincount(self._ids[vocab_positions], minlength=len(vocabulary))
            ),
        )[:-1]

    def texts_per_word(self) -> np.ndarray:
        return np.array(
            [
                np.count_nonzero(np.diff(self.owners[positions], prepend=-1))
                for positions in self.of_word
            ],
            int,
        )

    def of_phrase(self, phrase: np.ndarray) -> np.ndarray:
        """Return the start positions of exact matches of `phrase` that do not cross a text boundary."""
        starts = self.of_word[phrase[0]]
        starts = starts[starts + len(phrase) <= self.bounds[self.owners[starts] + 1]]
        for offset, word_id in enumerate(phrase[1:], 1):
            starts = starts[self._ids[starts + offset] == word_id]
        return starts

    def any_between(
        self,
        positions: np.ndarray,
        text_indices: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Return whether each given text contains any of the sorted `positions` between `low` and `high`, inclusive."""
        low = np.maximum(low, self.bounds[text_indices])
        high = np.minimum(high + 1, self.bounds[text_indices + 1])
        return np.searchsorted(positions, high) > np.searchsorted(positions, low)


def _find_template_matches(
    postings: _Postings, template: IndexedTemplate, index: LicenseIndex
) -> list[tuple[int, int, float]]:
    """Return (text index, start word offset, score) for each match of `template`."""
    anchor_hits = [
        postings.of_word[template.words[anchor]] for anchor in template.anchors
    ]
    if not any(map(len, anchor_hits)):
        return []
    alignments = [
        (postings.owners[positions], positions - anchor)
        for positions, anchor in zip(anchor_hits, template.anchors)
    ]
    text_indices, starts = np.unique(np.hstack(alignments), axis=1)
    low = starts - index.slack
    high = starts + index.slack
    scores = sum(
        weight
        * postings.any_between(
            postings.of_word[word_id], text_indices, low + position, high + position
        )
        for position, (word_id, weight) in enumerate(
            zip(template.words, template.weights)
        )
    ).round(9)
    is_match = scores >= index.min_score
    for phrase in template.key_phrases:
        last_start = high + len(template.words) - len(phrase)
        is_match &= postings.any_between(
            postings.of_phrase(phrase), text_indices, low, last_start
        )
    start_offsets = np.maximum(starts - postings.bounds[text_indices], 0)
    return list(
        zip(
            text_indices[is_match].tolist(),
            start_offsets[is_match].tolist(),
            scores[is_match].tolist(),
        )
    )


def _scan_licenses(texts: pa.Array, index: LicenseIndex) -> Columns:
    words = split_plain_words(texts)
    postings = _Postings(words, index.vocabulary)
    family_offsets, family_labels, notices = (
        [factory() for _ in range(len(texts))] for factory in (list, set, dict)
    )
    for label, phrase in index.families:
        for start in postings.of_phrase(phrase):
            text_index = postings.owners[start]
            family_offsets[text_index].append(start - postings.bounds[text_index])
            family_labels[text_index].add(label)
    for template in index.templates:
        for text_index, start, score in _find_template_matches(
            postings, template, index
        ):
            notices[text_index][template.label] = min(
                notices[text_index].get(template.label, (1, 0)), (-score, start)
            )
    return {
        "n_words": words.counts,
        "n_base": [len(starts) for starts in family_offsets],
        "first_word": [min(starts, default=None) for starts in family_offsets],
        "last_word": [max(starts, default=None) for starts in family_offsets],
        "base_labels": [sorted(labels) for labels in family_labels],
        "notices": [
            [
                (label, start, -neg_score)
                for label, (neg_score, start) in sorted(best_matches.items())
            ]
            for best_matches in notices
        ],
    }


def with_licenses(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Scan the full `text` for licenses and add the result columns, replacing any with the same names.

    Words are alphanumeric runs, indexed from 0 and compared ignoring ASCII case. `n_base` counts license family
    mentions, `first_word` and `last_word` are the offsets of the first and last mention (null if none), and
    `base_labels` lists their families. `notices` holds the best match per label, with ties going to the earliest.
    `labels` is the sorted union of family and notice labels, and `score` is the highest notice score, or 0.

    Null or empty texts have no words or labels. Duplicate rows get identical results.
    """
    scanned_df = with_computed_columns(
        docs, text_or_empty(), _SCAN_SCHEMA, lambda texts: _scan_licenses(texts, index)
    )
    return scanned_df.withColumns(
        {
            "labels": F.array_sort(F.array_union("base_labels", "notices.label")),
            "score": F.coalesce(F.array_max("notices.score"), F.lit(0.0)),
        }
    )
