"""Rule-based quality filters on text length, repetition, and distance from reference language distributions.

A text's character class and common word histograms are compared with each language's using the Jensen-Shannon
distance. The references are corpus-wide medians, so they are robust even if a third of all rows are low quality.
Only counts pre-aggregated per batch are shuffled, never the texts.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import text_statistics as statistics
from shoplake.llm.columnar import (
    Columns,
    WordBatch,
    compute_histograms,
    map_batches,
    group_indices,
    split_plain_words,
    split_words,
    with_computed_columns,
)
from shoplake.llm.tables import text_or_empty
from shoplake.operators.ordered import top_per_group

UNLABELLED = "und"

# Relative frequencies are quantized to this many steps, so an exact median only needs a bounded histogram.
SHARE_STEPS = 2000

_VERDICT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, reason string, nearest_lang string, class_distance double, word_distance double
"""


@dataclass(frozen=True)
class LanguageReference:
    """A language's typical character class and word distributions. The last word bin covers all other words."""

    lang: str
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Each distance requires a minimum sample of characters or words.

    Sampling noise moves a short text's histogram away from its language's, so each distance threshold is relaxed by
    `noise_allowance` times the expected divergence for a sample of that size.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    max_class_distance: float = 0.2
    min_class_sample: int = 80
    max_word_distance: float = 0.3
    min_word_sample: int = 50
    noise_allowance: float = 2.0


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of `counts` and the `reference` distribution."""
    freqs = _normalize_counts(counts)
    divergence = (
        _entropy((freqs + reference) / 2) - (_entropy(freqs) + _entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _entropy(freqs: np.ndarray) -> np.ndarray:
    return -(freqs * np.log2(np.where(freqs > 0, freqs, 1))).sum(axis=-1)


def _count_words(words: WordBatch, vocab: list[str]) -> np.ndarray:
    return compute_histograms(
        group_indices(words.counts),
        words.looked_up(vocab),
        (len(words.counts), len(vocab) + 1),
    )


def build_language_references(
    docs: DataFrame, vocab_size: int = 32, min_texts: int = 10
) -> list[LanguageReference]:
    """Build a reference for each `lang` with at least `min_texts` non-empty texts, using all of them.

    Texts with a null language are grouped under `und`. Of a language's top `vocab_size` words by document frequency,
    those with a median frequency of zero go in the bin for other words. The result size depends only on the number
    of languages.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit(UNLABELLED)).alias("lang"),
        text_or_empty().alias("text"),
    )
    top_words = _top_words_by_doc_frequency(texts, vocab_size, min_texts)
    n_classes = len(statistics.CHARACTER_CLASSES)
    references = []
    for lang, medians in sorted(
        _compute_median_shares(texts, top_words, min_texts).items()
    ):
        word_medians = medians[n_classes:]
        common_words = [
            word
            for word, median in zip(top_words.get(lang, []), word_medians)
            if median
        ]
        word_freqs = _normalize_counts(
            np.append(
                word_medians[word_medians > 0], max(SHARE_STEPS - word_medians.sum(), 0)
            )
        )
        references.append(
            LanguageReference(
                lang, _normalize_counts(medians[:n_classes]), common_words, word_freqs
            )
        )
    return references


def _top_words_by_doc_frequency(
    texts: DataFrame, limit: int, min_texts: int
) -> dict[str, list[str]]:
    """Return the words with the highest document frequency in each language."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        words = split_plain_words(batch["text"])
        langs = batch["lang"].dictionary_encode()
        text_idx, ids = statistics.get_distinct_words(words)
        keys, counts = np.unique(
            ids * len(langs.dictionary) + langs.indices.to_numpy()[text_idx],
            return_counts=True,
        )
        word_idx, lang_idx = np.divmod(keys, len(langs.dictionary))
        return {
            "lang": langs.dictionary.take(lang_idx),
            "word": words.vocabulary.take(word_idx),
            "texts": counts,
        }

    batch_counts = map_batches(
        texts, "lang string, word string, texts bigint", count_doc_frequencies
    )
    totals = (
        batch_counts.groupBy("lang", "word")
        .agg(F.sum("texts").alias("texts"))
        .where(F.col("texts") >= min_texts)
    )
    top_words = top_per_group(
        totals, ["lang"], [F.desc("texts"), "word"], limit, "place"
    )
    return dict(
        top_words.groupBy("lang").agg(F.sort_array(F.collect_list("word"))).collect()
    )


def _compute_median_shares(
    texts: DataFrame, top_words: Mapping[str, list[str]], min_texts: int
) -> dict[str, np.ndarray]:
    """Return each language's median frequencies, in quantization steps: character classes first, then `top_words`."""

    def count_steps(batch: pa.RecordBatch) -> Columns:
        columns = defaultdict(list)
        for lang in batch["lang"].unique().to_pylist():
            lang_texts = batch["text"].filter(
                pc.and_(pc.equal(batch["lang"], lang), pc.not_equal(batch["text"], ""))
            )
            word_freqs = _normalize_counts(
                _count_words(split_plain_words(lang_texts), top_words.get(lang, []))
            )[:, :-1]
            steps = np.rint(
                np.hstack(
                    [
                        _normalize_counts(
                            statistics.count_character_classes(lang_texts)
                        ),
                        word_freqs,
                    ]
                )
                * SHARE_STEPS
            ).astype(int)
            keys, counts = np.unique(
                steps * steps.shape[1] + np.arange(steps.shape[1]), return_counts=True
            )
            columns["lang"] += [lang] * len(keys)
            columns["bin"] += (keys % steps.shape[1]).tolist()
            columns["step"] += (keys // steps.shape[1]).tolist()
            columns["texts"] += counts.tolist()
        return columns

    batch_counts = map_batches(
        texts, "lang string, bin int, step int, texts bigint", count_steps
    )
    medians = (
        batch_counts.groupBy("lang", "bin", "step")
        .agg(F.sum("texts").alias("texts"))
        .groupBy("lang", "bin")
        .agg(
            F.percentile("step", 0.5, F.col("texts")).alias("median"),
            F.sum("texts").alias("texts"),
        )
        .where(F.col("texts") >= min_texts)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("bin", "median")))["median"])
    )
    return {lang: np.array(freqs) for lang, freqs in medians.collect()}


def with_quality_verdict(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics for each full `text` and a `kept` flag, replacing existing columns of the same names.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_symbols` markup symbols,
    `n_dup_lines` lines that duplicate an earlier one, and `n_repeat_words` words in repeated 8-grams. `base_failed`
    flags texts that are `too_short` or `repetitive`, including null and empty ones. Other texts are kept unless they
    have `odd_characters` or `odd_words` relative to their `nearest_lang`. `reason` names the first failed rule.

    The input `lang` is not trusted, and ties go to the first reference. A distance is null if the text is too short
    or there is no reference, and a null distance never rejects a text. Duplicate rows get the same result.
    """

    def evaluate_batch(texts: pa.Array) -> Columns:
        words = split_words(texts)
        class_counts = statistics.count_character_classes(texts)
        repeat_counts = statistics.count_repeated_words(words)
        langs, distances, ratios = _find_nearest_reference(
            class_counts, split_plain_words(texts), references, thresholds
        )
        violations = {
            "too_short": words.counts < thresholds.min_words,
            "repetitive": 100 * repeat_counts
            > thresholds.max_repeated_percent * words.counts,
            "odd_characters": ratios[0] > 1,
            "odd_words": ratios[1] > 1,
        }
        return {
            "n_words": words.counts,
            "word_chars": class_counts.sum(axis=1)
            - class_counts[:, statistics.SEPARATOR],
            "n_symbols": class_counts[:, statistics.MARKUP],
            "n_dup_lines": statistics.count_duplicate_lines(texts),
            "n_repeat_words": repeat_counts,
            "base_failed": violations["too_short"] | violations["repetitive"],
            "kept": ~np.any(list(violations.values()), axis=0),
            "reason": np.select(list(violations.values()), list(violations), None),
            "nearest_lang": langs,
            "class_distance": pa.array(distances[0], from_pandas=True),
            "word_distance": pa.array(distances[1], from_pandas=True),
        }

    return with_computed_columns(docs, text_or_empty(), _VERDICT_SCHEMA, evaluate_batch)


def _find_nearest_reference(
    class_counts: np.ndarray,
    words: WordBatch,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's nearest language, its class and word distances, and their ratios to the thresholds."""

    def compute_distance(
        counts: np.ndarray,
        reference_freqs: np.ndarray,
        threshold: float,
        min_length: int,
    ) -> tuple:
        length = counts.sum(axis=1)
        sampling_noise = (len(reference_freqs) - 1) / (
            8 * np.log(2) * np.maximum(length, 1)
        )
        distance = np.where(
            length >= min_length,
            jensen_shannon_distance(counts, reference_freqs),
            np.nan,
        )
        return distance, np.nan_to_num(distance) / np.sqrt(
            threshold**2 + thresholds.noise_allowance * sampling_noise
        )

    langs = np.full(len(class_counts), None)
    min_cost = np.full(len(class_counts), np.inf)
    distances = np.full((2, len(class_counts)), np.nan)
    ratios = np.zeros((2, len(class_counts)))
    for reference in references:
        word_counts = _count_words(words, reference.common_words)
        class_metrics = compute_distance(
            class_counts,
            reference.class_shares,
            thresholds.max_class_distance,
            thresholds.min_class_sample,
        )
        word_metrics = compute_distance(
            word_counts,
            reference.word_shares,
            thresholds.max_word_distance,
            thresholds.min_word_sample,
        )
        lang_distances, lang_ratios = np.stack([class_metrics, word_metrics], axis=1)
        # Prefer a language within both thresholds over any language that exceeds one.
        cost = lang_ratios.mean(axis=0) + (lang_ratios.max(axis=0) > 1)
        is_nearer = (cost < min_cost) & ~np.isnan(lang_distances).all(axis=0)
        langs[is_nearer], min_cost[is_nearer] = reference.lang, cost[is_nearer]
        distances[:, is_nearer], ratios[:, is_nearer] = (
            lang_distances[:, is_nearer],
            lang_ratios[:, is_nearer],
        )
    return langs, distances, ratios
