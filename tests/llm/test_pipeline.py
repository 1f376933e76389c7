"""Tests for each pipeline stage, the end-to-end run and all queries on empty tables. All texts are synthetic."""

import pytest

import corpus_pipeline
from shoplake.llm import queries, stages
from shoplake.llm.tables import stored
from shoplake.sources.raw_tables import table_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_shop_dir

QUERIES = [
    queries.byte_pair_round_trip,
    queries.nearest_embeddings,
    queries.personal_data_spans,
    queries.packed_sequences,
    queries.license_labels,
    queries.predicted_languages,
    queries.similar_documents,
    queries.quality_scores,
    queries.quality_verdicts,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("empty-corpus"))
    other_schemas = {
        "labels": "doc_id bigint, quality int",
        "embeddings": "vec_id bigint, embedding array<float>",
    }
    for name, schema in {"documents": DOCUMENT_SCHEMA, **other_schemas}.items():
        table(spark, schema, []).write.parquet(table_path(corpus_dir, name))
    return corpus_dir


def test_each_stage_handles_its_target_rows_and_preserves_schema(spark):
    clean_rows = [
        (seed, generate_prose(seed, 150, lang), lang)
        for seed, lang in enumerate(["aa", "bb"] * 15)
    ]
    duplicate_rows = [
        (100, clean_rows[0][1], "aa"),
        (101, apply_random_edits(clean_rows[1][1], 0, 1), "bb"),
        clean_rows[2],
    ]
    valid_edge_rows = [
        (102, f"{generate_prose(50)} me@example.org", "aa"),
        (103, generate_prose(51, 100, "bb"), None),
        (None, generate_prose(52), "aa"),
    ]
    valid_edge_rows += [(104, generate_prose(53, 100_000), "aa")]
    low_quality_rows = [
        (200 + i, text, "aa")
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(54).upper()])
    ]
    rows = [
        (*row, None, None)
        for row in clean_rows + duplicate_rows + valid_edge_rows + low_quality_rows
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows),
        "kept",
        "score",
        "row",
        "size",
        "spans",
        "length",
        "count",
    )

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], ""), name))
    _, filtered_df, identified_df, deduplicated_df, redacted_df, packed_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert (
        filtered_df.count()
        == identified_df.count()
        == len(rows) - len(low_quality_rows)
    )
    assert collect_by_id(identified_df.filter("doc_id = 103"), "lang") == ["bb"]
    expected_texts = {doc_id: text for doc_id, text, _ in clean_rows + valid_edge_rows}
    assert_rows(deduplicated_df.select("doc_id", "text"), expected_texts.items())
    expected_texts[102] = f"{generate_prose(50)} <EMAIL>"
    expected = {
        (doc_id, text, len(text), "clash") for doc_id, text in expected_texts.items()
    }
    assert (
        set(redacted_df.select("doc_id", "text", "n_chars", "kept").collect())
        == expected
    )
    assert {row.doc_id for row in packed_df.collect()} == set(expected_texts)


def test_language_stage_drops_only_texts_without_letters_when_unlabelled(spark):
    docs = make_documents(spark, ["words", "123", None], dict.fromkeys(range(3)))
    assert collect_by_id(
        stages.drop_unidentified_languages(spark, docs, ""), "text"
    ) == ["words"]


def test_pipeline_packs_sample_corpus_with_high_utilization(spark):
    chunks = corpus_pipeline.run(spark, sample_shop_dir("sf0.001")).collect()
    assert 0.6 * 200 < len({row.doc_id for row in chunks}) < 0.9 * 200
    assert sum(row.length for row in chunks) > 0.97 * 2048 * len(
        {row.sequence_id for row in chunks}
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
