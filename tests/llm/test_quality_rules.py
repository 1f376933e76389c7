"""Tests for quality metrics against brute-force counts, and distances on clean and synthetic low-quality texts."""

from math import log2, sqrt
from random import Random

import numpy as np
import pytest

from shoplake.llm.quality_rules import (
    jensen_shannon_distance,
    build_language_references,
    with_quality_verdict,
)
from shoplake.llm.queries import quality_verdicts
from shoplake.llm.tables import read_corpus_table
from tests.llm.brute_force import text_measures
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def references(spark):
    """Build references where a third of `aa` rows duplicate one low-quality text and one label is too rare to qualify."""
    langs = ["aa"] * 60 + ["bb"] * 30 + [None] * 30
    texts = [
        generate_prose(seed, 200, lang or "cc") for seed, lang in enumerate(langs)
    ] + [generate_prose(0).replace(" ", " | ")] * 31
    return build_language_references(
        make_documents(spark, texts, dict(enumerate([*langs, "rare"])))
    )


def run_quality_rules(spark, texts: list, references, *columns: str) -> list:
    docs = with_conflicting_columns(
        make_documents(spark, texts), "kept", "n_words", "reason"
    )
    return collect_by_id(with_quality_verdict(docs, references), *columns)


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_histograms():
    distances = jensen_shannon_distance(
        np.array([[7, 0], [0, 2], [3, 3]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, sqrt(1.5 - 0.75 * log2(3))])


def test_metrics_match_brute_force_counts(spark, references):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 300_000) * 2,
        "a " * 8,
        "a " * 8,
        "a " * 9,
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "a\n", "# ", "\n"], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    assert run_quality_rules(spark, texts, references, *MEASURES) == [
        *map(text_measures, texts)
    ]


def test_base_thresholds_at_boundary_values(spark):
    def make_words(count: int, prefix: str) -> str:
        return " ".join(f"{prefix}{number}" for number in range(count))

    texts = [make_words(19, "w"), make_words(20, "w")]
    texts += [
        f"{make_words(9, 'r')} {make_words(n_unique, 'w')} {make_words(9, 'r')}"
        for n_unique in (42, 41)
    ]
    assert run_quality_rules(spark, texts, [], "reason") == [
        "too_short",
        None,
        None,
        "repetitive",
    ]


def test_references_reflect_typical_text_per_language(references):
    assert [reference.lang for reference in references] == ["aa", "bb", "und"]
    for reference, (common_words, _) in zip(references, LANGUAGES.values()):
        assert set(common_words) <= set(reference.common_words)
        assert reference.class_shares[
            1
        ] == 0 and reference.word_shares.sum() == pytest.approx(1)


def test_keeps_clean_texts_across_lengths_and_languages(spark, references):
    cases = [
        (seed, n_words, lang)
        for seed in range(500, 530)
        for n_words in (20, 50, 300)
        for lang in LANGUAGES
    ]
    actual = run_quality_rules(
        spark,
        [generate_prose(*case) for case in cases],
        references,
        "kept",
        "nearest_lang",
    )
    assert all(kept for kept, _ in actual)
    assert [lang for _, lang in actual[6:9]] == ["aa", "bb", "und"]


def test_rejects_low_quality_texts_with_expected_reason(spark, references):
    text = generate_prose(700, 600)
    keywords = " ".join(word for word in text.split() if len(word) > 5)
    low_quality_texts = [
        text.upper(),
        *(text.replace(" ", filler) for filler in (" | ", " 2025 ", " the the ")),
        keywords,
    ]
    assert (
        run_quality_rules(spark, low_quality_texts, references, "reason")
        == ["odd_characters"] * 3 + ["odd_words"] * 2
    )


def test_skips_language_distances_for_short_texts(spark, references):
    texts = [" ".join("ABCDEFGHIJKLMNOPQRST"), generate_prose(0, 30)]
    letters_row, sentence_row = run_quality_rules(
        spark, texts, references, "kept", "class_distance", "word_distance"
    )
    assert (
        letters_row == (True, None, None)
        and sentence_row[1] > 0
        and sentence_row[2] is None
    )


def test_query_keeps_high_quality_and_rejects_low_quality_documents(
    spark, sample_corpus
):
    labelled_df = quality_verdicts(spark, sample_corpus).join(
        read_corpus_table(spark, sample_corpus, "labels"), "doc_id"
    )
    verdicts = collect_by_id(labelled_df.filter("n_words >= 20"), "quality", "kept")
    assert (
        np.mean([kept for is_high_quality, kept in verdicts if is_high_quality]) >= 0.99
    )
    assert (
        np.mean([kept for is_high_quality, kept in verdicts if not is_high_quality])
        <= 0.1
    )
