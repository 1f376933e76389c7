"""Queries that run each corpus operator on its full table and return compact per-document results."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.byte_pairs import BytePairCodec, with_decoded_bytes, with_token_ids
from shoplake.llm.columnar import Columns, with_computed_columns
from shoplake.llm.language import train_language_model, with_language
from shoplake.llm.licenses import build_license_index, with_licenses
from shoplake.llm.personal_data import RULES, find_personal_data, with_spans
from shoplake.llm.quality_rules import build_language_references, with_quality_verdict
from shoplake.llm.similarity_join import cluster_near_duplicates
from shoplake.llm.site_quality import compute_quality_posteriors, url_host, url_section
from shoplake.llm.stages import pack_sequences
from shoplake.llm.tables import read_corpus_table, get_tokenizer_path
from shoplake.llm.top_k import quantize, top_k_inner_products

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _hash_token_ids(id_lists: pa.ListArray) -> Columns:
    ids = id_lists.values.to_numpy().astype(np.dtype("<u4"))
    offsets = id_lists.offsets.to_pylist()
    return {
        "ids_sha256": [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in zip(offsets, offsets[1:])
        ]
    }


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning the token count and SHA-256 digests of the ids and decoded bytes."""
    codec = BytePairCodec.from_file(get_tokenizer_path(BYTE_VOCABULARY))
    decoded = with_decoded_bytes(
        with_token_ids(_read_texts(spark, data_dir), codec), codec
    )
    return with_computed_columns(
        decoded, F.col("token_ids"), "ids_sha256 string", _hash_token_ids
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th embedding by inner product, with vectors quantized to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII rule matches (counts by kind and a digest) and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_matches(kind: str) -> Column:
        return F.size(
            F.filter("spans", lambda span: span.by_rule & (span.kind == kind))
        ).cast("bigint")

    texts = _read_texts(spark, data_dir)
    return with_spans(texts, find_personal_data(texts)).select(
        "doc_id",
        *[count_rule_matches(kind).alias(f"n_{kind}") for kind in RULES],
        F.sha2(format_spans(F.filter("spans", lambda span: span.by_rule)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 2,048 tokens and return the position of each chunk."""
    return pack_sequences(spark, _read_texts(spark, data_dir), data_dir)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions a license family and which license notices it contains."""
    texts = _read_texts(spark, data_dir)
    return with_licenses(texts, build_license_index(texts)).select(
        *("doc_id", "n_words", "n_base", "first_word", "last_word"),
        *(F.array_join(name, ",").alias(name) for name in ("base_labels", "labels")),
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is `held_out` from training so that accuracy can be measured."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (3-word shingles, Jaccard similarity >= 0.9)."""
    return cluster_near_duplicates(_read_texts(spark, data_dir), width=3, threshold=0.9)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and source. Sources without a URL section are split by language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    section = F.coalesce(F.nullif(url_section(F.col("source")), F.lit("")), "lang")
    return compute_quality_posteriors(docs, labels, url_host(F.col("source")), section)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances to the nearest language, and whether it passes the rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_quality_verdict(
        docs.select("doc_id", "text"), build_language_references(docs)
    ).drop("text")
