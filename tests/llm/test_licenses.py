"""Tests for license detection: families against a brute-force search, and complete, edited and partial notices."""

from random import Random

import pytest

from shoplake.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from shoplake.llm.licenses import build_license_index, with_licenses
from shoplake.llm.queries import license_labels
from shoplake.llm.tables import read_corpus_table
from tests.llm.brute_force import license_mentions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

BSD_LICENSE_TEXT = next(
    template.text for template in STANDARD_TEMPLATES if template.label == "bsd"
)


def scan_licenses(spark, texts: list, *columns: str) -> list:
    docs = with_conflicting_columns(
        make_documents(spark, texts), "labels", "score", "n_words"
    )
    return collect_by_id(with_licenses(docs, build_license_index(docs)), *columns)


def test_license_families_match_brute_force_phrase_search(spark):
    rng = Random(0)
    fragments = [
        "MIT",
        "Apache",
        "general",
        "PUBLIC",
        "license",
        "licenseé",
        " ",
        " ",
        " ",
        "_",
        "\n*",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ends in MIT",
        "license starts",
        f"{generate_prose(0, 500_000)} MIT-License",
    ]
    texts += ["".join(rng.choices(fragments, k=200)) for _ in range(200)] * 2
    actual = scan_licenses(
        spark, texts, "n_words", "n_base", "first_word", "last_word", "base_labels"
    )
    assert actual == [*map(license_mentions, texts)]


def test_each_template_in_a_code_comment_matches_only_itself(spark):
    texts = [
        f"{generate_prose(0, 30)} /* {template.text.upper().replace(' ', ' * ')} */ end"
        for template in STANDARD_TEMPLATES
    ]
    assert scan_licenses(spark, texts, "notices") == [
        [(template.label, 30, 1.0)] for template in STANDARD_TEMPLATES
    ]


def test_tolerates_minor_edits_but_not_changed_key_phrases_or_fragmented_notices(spark):
    reworded = BSD_LICENSE_TEXT.replace(
        "with or without", "whether with or without any"
    ).replace("Redistribution", "Sharing")
    negated = BSD_LICENSE_TEXT.replace("are permitted", "are not permitted")
    fragmented = BSD_LICENSE_TEXT.replace(
        "forms,", f"forms {generate_prose(0, 20)}"
    ).replace("modification,", f"modification {generate_prose(1, 20)}")
    actual = scan_licenses(
        spark,
        [reworded, negated, fragmented, BSD_LICENSE_TEXT[:60], BSD_LICENSE_TEXT[60:]],
        "labels",
        "score",
    )
    assert [labels for labels, _ in actual] == [["bsd"], [], [], [], []]
    assert 0.75 < actual[0][1] < 1 and actual[1][1] == 0


def test_index_uses_rarest_corpus_words_as_anchors(spark):
    template = LicenseTemplate("own", "alpha beta gamma", ("beta",))
    for common_text, rare_word_position in (("alpha beta", 2), ("beta gamma", 0)):
        index = build_license_index(
            make_documents(spark, [common_text] * 50), [template]
        )
        assert index.templates[0].anchors.tolist() == [rare_word_position]
    with pytest.raises(ValueError, match="needs a word"):
        build_license_index(
            make_documents(spark, []), [LicenseTemplate("blank", "...", ())]
        )


def test_query_labels_only_documents_with_a_license_line(spark, sample_corpus):
    labels_by_phrase = {
        "MIT License": "mit",
        "Apache": "apache,apache-2.0",
        "GNU": "gpl,gpl-3.0",
        "CC BY-NC": "cc-by-nc-4.0",
    }
    labels_by_phrase["rights reserved"] = "all-rights-reserved"
    texts = collect_by_id(read_corpus_table(spark, sample_corpus, "documents"), "text")
    expected = [
        next(
            (labels for phrase, labels in labels_by_phrase.items() if phrase in text),
            "",
        )
        for text in texts
    ]
    assert collect_by_id(license_labels(spark, sample_corpus), "labels") == expected
