"""Tests for PII detection rules, bootstrapping and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
from random import Random

from shoplake.llm.bootstrapping import BootstrapSettings
from shoplake.llm.personal_data import find_personal_data, redacted, with_spans
from shoplake.llm.queries import personal_data_spans
from shoplake.llm.tables import read_corpus_table
from tests.llm.brute_force import rule_spans
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

CARD_NUMBER = "4111 1111-1111 1111"
EDGE_CASES = [
    "a@b.c_d@e.f and x@y and é\N{SHOPPING TROLLEY}z@example.org.",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 0000000000255.0.0.0 1.2.3 99999999999.1.1.1",
    f"{CARD_NUMBER} 7, {CARD_NUMBER}, 4111111111111112, 000000000000, 00000000000, {'0' * 20}",
    "+1 (555) 010-0199. +12345678 +1234567890123456 +000000000000 +1.2.3.4-56789 10.0.0.1@example.org",
]


def detect_model_spans(spark, texts: list[str], **options) -> list[tuple[str, str]]:
    docs = make_documents(spark, texts)
    rows = collect_by_id(
        with_spans(docs, find_personal_data(docs, **options)), "text", "spans"
    )
    return [
        (span.kind, text[span.start : span.end])
        for text, spans in rows
        for span in spans
        if not span.by_rule
    ]


def test_rule_spans_match_reference_patterns(spark):
    rng = Random(0)
    fragments = [
        "1",
        "25",
        "0",
        "256",
        ".",
        ".",
        "@",
        "a",
        "+1",
        "-",
        " ",
        "(",
        "_",
        "é",
        "0000",
        CARD_NUMBER,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASES,
        *("".join(rng.choices(fragments, k=60)) for _ in range(1500)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "spans", "document", "value", "kind", "start"
    )
    actual = collect_by_id(with_spans(docs, find_personal_data(docs)), "spans")
    assert [
        [(s.kind, s.start, s.end) for s in spans if s.by_rule] for spans in actual
    ] == [*map(rule_spans, texts)]
    assert {span.kind for spans in actual[-1500:] for span in spans} >= {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_redaction_handles_long_runs_and_many_matches(spark):
    runs = ["a" * 500_000, "7" * 500_000, "7 " * 250_000 + "x", "a." * 250_000]
    pii_texts = ["a@b" + ".c" * 100_000, "é 10.0.0.1 " * 20_000]
    docs = make_documents(spark, [f"{run} x@example.org" for run in runs] + pii_texts)
    redacted_texts = collect_by_id(redacted(docs, find_personal_data(docs)), "text")
    assert redacted_texts == [
        *(f"{run} <EMAIL>" for run in runs),
        "<EMAIL>",
        "é <IP> " * 20_000,
    ]


def test_bootstrapping_learns_new_identifiers_and_patterns_iteratively(spark):
    local_numbers = [f"555-01{number}0" for number in range(8)]
    texts = [f"please dial +1 555 010 01{number:02}" for number in range(30)]
    texts += [
        f"{context} {number}"
        for context in ("please dial", "desk extension")
        for number in local_numbers
    ]
    texts += ["desk extension 777-0100", "part number 888-0100"]
    first_iteration_spans = [("phone", number) for number in local_numbers * 2]
    assert (
        detect_model_spans(spark, texts, settings=BootstrapSettings(iterations=1))
        == first_iteration_spans
    )
    assert detect_model_spans(spark, texts) == [
        *first_iteration_spans,
        ("phone", "777-0100"),
    ]


def test_bootstrapping_ignores_ambiguous_or_duplicate_contexts_and_invalid_identifiers(
    spark,
):
    texts = [
        f"see {value}"
        for number in range(20)
        for value in (f"10.0.0.{number}", f"u{number}@example.org")
    ]
    texts += ["see fig-1234", *["write to one@example.org"] * 50, "write to box-1234"]
    texts += [*(f"host 10.0.1.{number}" for number in range(20)), "host 10.0.1.999"]
    assert detect_model_spans(spark, texts) == []


def test_detects_card_number_adjacent_to_another_number(spark):
    assert detect_model_spans(
        spark, ["4111111111111111 12/30", "4111111111111112 12/30"]
    ) == [("card", "4111111111111111")]


def test_learns_new_pii_types_from_custom_seeds_and_secret_assignments(spark):
    customer_ids = [f"KD-{number}0417" for number in range(9)]
    seeds = table(
        spark,
        "value string, kind string",
        [(customer_id, "customer") for customer_id in customer_ids[:8]],
    )
    texts = [
        *(f"customer no. {customer_id}" for customer_id in customer_ids),
        'token = "abc123def456"',
        "leaked abc123def456",
    ]
    expected = [
        *(("customer", customer_id) for customer_id in customer_ids),
        *[("secret", "abc123def456")] * 2,
    ]
    assert detect_model_spans(spark, texts, known=seeds) == expected


def test_redaction_modifies_only_detected_spans(spark):
    cases = {
        (
            1,
            "\N{SHOPPING TROLLEY} a@example.org﻿, 10.0.0.1",
        ): "\N{SHOPPING TROLLEY} <EMAIL>﻿, <IP>",
        (
            1,
            "same id, other text 10.0.0.1@example.org!",
        ): "same id, other text <EMAIL>!",
        (None, CARD_NUMBER): "<CARD>",
        (2, "in 2025"): "in 2025",
        (3, None): None,
    }
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [(*row, None, None, None) for row in cases] * 2),
        "spans",
        "row",
    )
    redacted_df = redacted(docs, find_personal_data(docs))
    assert redacted_df.columns == docs.columns
    assert_rows(
        redacted_df,
        [
            (row[0], text, None, None, None, *["clash"] * 3)
            for row, text in cases.items()
        ]
        * 2,
    )


def test_query_counts_and_hashes_spans_without_python_udfs(
    spark, sample_corpus, capsys
):
    def build_expected_row(text: str) -> tuple:
        spans = rule_spans(text)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        return (
            *(
                sum(span[0] == kind for span in spans)
                for kind in ("email", "ip", "card", "phone")
            ),
            digest,
        )

    result = personal_data_spans(spark, sample_corpus)
    texts = collect_by_id(read_corpus_table(spark, sample_corpus, "documents"), "text")
    assert collect_by_id(
        result, "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
    ) == [*map(build_expected_row, texts)]
    result.explain()
    assert "Python" not in capsys.readouterr().out
