"""Tests for chunking against the `tokenizers` library and sequence packing against sequential best-fit decreasing."""

import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplake.llm.packing import assemble_sequences, pack_best_fit
from shoplake.llm.pieces import WordTokenizer, chunk_documents
from shoplake.llm.stages import SEQUENCE_VOCABULARY
from shoplake.llm.tables import get_tokenizer_path
from shoplake.session import overridden
from tests.llm.brute_force import best_fit_decreasing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

TRICKY_PARTS = [*"aJSÉİΣЖ\u030c\u0958'.,!7 \n\xa0", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def tokenizer() -> WordTokenizer:
    return WordTokenizer(get_tokenizer_path(SEQUENCE_VOCABULARY))


@pytest.fixture(scope="module")
def plain() -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(SEQUENCE_VOCABULARY)))


def validate_and_count_sequences(placements: list, capacity: int) -> int:
    """Assert that no sequence has gaps or overlaps or exceeds `capacity`, and return the sequence count."""
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def test_chunks_contain_all_token_ids_followed_by_eos(spark, tokenizer, plain):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000, "cc"),
        "a " * 63,
        "a " * 64,
        "a " * 64,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 64):
            chunk = ids[start : start + 64]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, start // 64, start, len(chunk), checksum, chunk))
    docs = with_conflicting_columns(make_documents(spark, texts), "length", "piece")
    assert sorted(chunk_documents(docs, tokenizer, 64, end_id=0).collect()) == expected


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TRICKY_PARTS)).map("".join))
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, plain, text):
    assert (
        tokenizer.encode(pa.array([text]))[0].tolist()
        == plain.encode(text, add_special_tokens=False).ids
    )


def test_characters_before_punctuation_match_reference_tokenizer(tokenizer, plain):
    text = " ".join(f"J{chr(codepoint)}." for codepoint in range(0x600))
    assert (
        tokenizer.encode(pa.array([text]))[0].tolist()
        == plain.encode(text, add_special_tokens=False).ids
    )


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize(
    "length",
    [
        lambda rng: min(int(rng.lognormvariate(4, 1)) + 1, 256),
        lambda rng: rng.choice([90, rng.randint(30, 120), rng.randint(30, 120)]),
        lambda rng: 1,
        lambda rng: 129,
    ],
    ids=["long tail", "hot length", "tiny", "over half"],
)
def test_packing_efficiency_matches_sequential_best_fit(spark, length):
    rng = Random(0)
    rows = [(i // 2, length(rng)) for i in range(3000)]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        placements = pack_best_fit(
            table(spark, "doc_id bigint, length bigint", rows), 256
        ).collect()
    assert Counter(row[:2] for row in placements) == Counter(rows)
    assert validate_and_count_sequences(placements, 256) <= 1.005 * best_fit_decreasing(
        [size for _, size in rows], 256
    )


def test_assigns_chunks_by_best_fit_and_leaves_invalid_lengths_unassigned(spark):
    df = table(
        spark,
        "doc_id bigint, length bigint",
        [(None, 6), (1, 7), (2, 8), (3, 3), (4, None), (5, 0), (6, 11)],
    )
    placements = pack_best_fit(
        with_conflicting_columns(
            df, "sequence_id", "offset", "kind", "size", "piece", "position"
        ),
        10,
    )
    expected = [
        (6, 0, 0),
        (7, 1, 0),
        (3, 1, 7),
        (8, 2, 0),
        *((length, None, None) for length in (None, 0, 11)),
    ]
    assert_rows(placements.select("length", "sequence_id", "offset"), expected)


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark, tokenizer):
    docs = make_documents(
        spark, [None, *(generate_prose(seed, 3 * seed) for seed in range(12))]
    )
    chunks = chunk_documents(docs.union(docs), tokenizer, 32, end_id=0)
    placements = pack_best_fit(chunks.drop("token_ids"), 32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks, placements).collect()
    }
    tokens_by_chunk = {
        (row.doc_id, row.piece): row.token_ids for row in chunks.collect()
    }
    for row in placements.collect():
        assert (
            sequences[row.sequence_id].token_ids[row.offset :][: row.length]
            == tokens_by_chunk[row.doc_id, row.piece]
        )
    assert sum(sum(row.piece_lengths) for row in sequences.values()) == 2 * sum(
        map(len, tokens_by_chunk.values())
    )
