"""Tests for the backtracking BPE encoder: parity with `tiktoken` and lossless round trips."""

import base64
import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    with_decoded_bytes,
    with_token_ids,
)
from shoplake.llm.queries import BYTE_VOCABULARY, byte_pair_round_trip
from shoplake.llm.tables import read_corpus_table, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def merge():
    lines = map(
        bytes.split, get_tokenizer_path(BYTE_VOCABULARY).read_bytes().splitlines()
    )
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@settings(deadline=None, max_examples=300)
@given(
    st.text(
        st.characters(max_codepoint=0x52F)
        | st.sampled_from(" \n'st.-=漢 　\N{SHOPPING TROLLEY}")
    )
)
def test_backtracking_encoder_matches_tiktoken(codec, merge, text):
    assert codec.encode(text).tolist() == merge(text)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=6), unique=True, max_size=25),
    st.text("ab", max_size=60),
)
def test_matches_tiktoken_for_arbitrary_ranks_including_unreachable_tokens(
    tokens, text
):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert BytePairCodec(ranks).encode(text).tolist() == make_tiktoken_encoder(ranks)(
        text
    )


@pytest.mark.parametrize("unit", ["a", "ab", "-", " ", "7", "é"])
def test_encodes_long_runs_without_truncation(codec, merge, unit):
    assert codec.encode(unit * 50_001).tolist() == merge(unit * 50_001)


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec({b"a": 0})


def test_round_trip_preserves_edge_case_long_and_duplicate_texts(spark, codec, merge):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 600_000), "twice", "twice"]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "token_ids", "decoded"
    )
    result = with_decoded_bytes(with_token_ids(docs, codec), codec)
    assert result.columns == docs.columns
    assert collect_by_id(result, "token_ids", "decoded") == [
        (merge(text or ""), (text or "").encode()) for text in texts
    ]


def test_decodes_null_and_unknown_ids_as_replacement_character(spark, codec):
    df = table(
        spark,
        "doc_id bigint, token_ids array<int>",
        [(0, None), (1, [64, None, -1, codec.size])],
    )
    assert collect_by_id(with_decoded_bytes(df, codec), "decoded") == [
        b"",
        "a���".encode(),
    ]


def test_query_returns_token_count_and_hashes_per_document(spark, sample_corpus, merge):
    def build_expected_row(text: str) -> tuple:
        ids = merge(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    texts = collect_by_id(read_corpus_table(spark, sample_corpus, "documents"), "text")
    result = byte_pair_round_trip(spark, sample_corpus)
    assert collect_by_id(result, "n_tokens", "ids_sha256", "decoded_sha256") == [
        *map(build_expected_row, texts)
    ]
