"""Tests for language identification: finite-difference gradient checks and accuracy on unseen texts."""

import zlib

import numpy as np
import pytest

from shoplake.llm.byte_network import ByteNetwork, NetworkSettings
from shoplake.llm.language import train_language_model, with_language
from shoplake.llm.queries import predicted_languages
from shoplake.llm.tables import read_corpus_table
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

FAST_SETTINGS = NetworkSettings(steps=150)


@pytest.fixture(scope="module")
def labelled(spark):
    """Build a training set with one rare language, one-third duplicate rows and unlabelled edge-case texts."""
    langs = ["aa"] * 150 + ["bb"] * 40 + ["cc"] * 4
    texts = (
        [generate_prose(seed, 80, lang) for seed, lang in enumerate(langs)]
        + [generate_prose(0)] * 100
        + EDGE_CASE_TEXTS
    )
    return make_documents(
        spark,
        texts,
        dict(enumerate(langs + ["aa"] * 100 + [None] * len(EDGE_CASE_TEXTS))),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_texts=90, settings=FAST_SETTINGS)


def test_gradients_match_finite_differences():
    network = ByteNetwork(3, NetworkSettings(window=12, filters_per_width=3))
    rng = np.random.default_rng(0)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(0, 256, (6, 12))
    labels = rng.integers(0, 3, 6)
    loss, gradients = network.gradients(windows, labels)
    for name, gradient in gradients.items():
        step = 1e-7 * rng.standard_normal(gradient.shape) * (gradient != 0)
        network.weights[name] += step
        assert network.gradients(windows, labels)[0] - loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        network.weights[name] -= step


def test_identifies_unseen_texts_regardless_of_length_or_label(spark, model):
    cases = [(lang, n_words) for lang in LANGUAGES for n_words in (6, 12, 100, 3000)]
    docs = make_documents(
        spark,
        [generate_prose(1000 + n_words, n_words, lang) for lang, n_words in cases],
    )
    assert collect_by_id(with_language(docs, model), "lang_pred") == [
        lang for lang, _ in cases
    ]


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    mixed_text = f"{generate_prose(0, 100_000)[:400_000]} {generate_prose(0, 200_000, 'bb')[:600_000]}"
    [(lang, score)] = collect_by_id(
        with_language(make_documents(spark, [mixed_text]), model), "lang_pred", "score"
    )
    assert lang == "bb" and score == pytest.approx(0.6, abs=0.03)


def test_language_is_undetermined_only_for_texts_without_letters(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "score", "lang_pred"
    )
    for text, lang, score in collect_by_id(
        with_language(docs, model), "text", "lang_pred", "score"
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in LANGUAGES and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_training_is_independent_of_row_order(labelled, model):
    retrained = train_language_model(
        labelled.repartition(5), max_texts=90, settings=FAST_SETTINGS
    )
    assert np.array_equal(
        retrained.network.weights["filters"], model.network.weights["filters"]
    )


def test_all_texts_are_undetermined_without_training_labels(spark):
    docs = make_documents(spark, [generate_prose(0), "123"], {0: None})
    assert collect_by_id(
        with_language(docs, train_language_model(docs)), "lang_pred"
    ) == ["und", "und"]


def test_query_is_accurate_on_held_out_documents(spark, sample_corpus):
    ground_truth = collect_by_id(
        read_corpus_table(spark, sample_corpus, "documents"), "doc_id", "lang"
    )
    predictions = collect_by_id(
        predicted_languages(spark, sample_corpus), "held_out", "lang_pred"
    )
    assert [held_out for held_out, _ in predictions] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, _ in ground_truth
    ]
    assert (
        np.mean(
            [
                lang == lang_pred
                for (_, lang), (held_out, lang_pred) in zip(ground_truth, predictions)
                if held_out
            ]
        )
        >= 0.98
    )
