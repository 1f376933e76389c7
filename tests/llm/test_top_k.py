"""Tests for block-max top-k search against brute-force scoring of all pairs."""

from math import inf, nan
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.llm.queries import nearest_embeddings
from shoplake.llm.top_k import quantize, search_shard, top_k_inner_products
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    run_sql_definition,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def shard_hits(
    vectors: dict[int, list[int]], k: int, block_rows: int
) -> tuple[list[tuple], int]:
    vector_table = pa.table(
        {
            "vec_id": list(vectors),
            "vector": pa.array(list(vectors.values()), pa.list_(pa.int64())),
        }
    )
    hits, n_scored = search_shard(vector_table, vector_table, k, block_rows)
    return sorted(zip(*hits.to_pydict().values())), n_scored


def expected_hits(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    return sorted(
        (query_id, *hit) for query_id, _, *hit in brute_force.top_k(vectors, vectors, k)
    )


@pytest.mark.parametrize(
    "largest", [2, 2**13, 2**30], ids=["ties", "beyond floats", "beyond doubles"]
)
@settings(deadline=None, max_examples=60)
@given(data=st.data(), k=st.integers(1, 5), block_rows=st.integers(1, 6))
def test_pruned_search_matches_brute_force(largest, data, k, block_rows):
    vector_strategy = st.lists(st.integers(-largest, largest), max_size=4)
    vectors = data.draw(
        st.dictionaries(st.integers(-50, 50), vector_strategy, min_size=1, max_size=40)
    )
    assert shard_hits(vectors, k, block_rows)[0] == expected_hits(vectors, k)


def test_prunes_most_blocks_when_vectors_are_clustered_by_id():
    rng = Random(0)
    vectors = {
        vec_id: [rng.randint(-2, 2) + 40 * (axis == vec_id // 16) for axis in range(20)]
        for vec_id in range(320)
    }
    hits, n_scored = shard_hits(vectors, 5, 16)
    assert hits == expected_hits(vectors, 5)
    assert n_scored == len(vectors)


def test_scores_saturate_on_int64_overflow():
    assert shard_hits({0: [2**62], 1: [-(2**62)]}, 1, 4)[0] == [
        (0, 1, 1 - 2**63),
        (1, 0, 1 - 2**63),
    ]


def test_top_k_is_exact_across_shards_and_batches_with_duplicate_vectors(spark):
    rng = Random(1)
    vectors = {
        i * 7 - 90: [rng.randint(-9, 9) if i % 3 else 5 for _ in range(6)]
        for i in range(300)
    }
    edge_case_rows = [(-90, [5] * 6), (-90, [-1] * 6), (None, [9] * 6), (5000, None)]
    df = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, [*vectors.items(), *edge_case_rows]),
        "score",
        "shard",
        "batch",
        "rank",
    )
    actual = top_k_inner_products(
        df.filter("vec_id % 4 = 0"), df, 7, block_rows=8, shard_rows=64, batch_rows=20
    )
    assert_rows(
        actual,
        brute_force.top_k(
            {vec_id: vectors[vec_id] for vec_id in vectors if vec_id % 4 == 0},
            vectors,
            7,
        ),
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 0.0], [], None, [1.0, None], [nan], [-inf, 1.0], [3e38]]
    df = table(spark, "doc_id bigint, embedding array<float>", enumerate(vectors))
    result = collect_by_id(
        df.withColumn("vector", quantize(F.col("embedding"), 64)), "vector"
    )
    assert result == [[32, -1, 0], [], None, None, None, None, [2**63 - 1]]


def test_query_matches_sql_definition(spark, sample_corpus):
    expected = run_sql_definition(sample_corpus, "embeddings", "nearest_embeddings")
    assert_rows(nearest_embeddings(spark, sample_corpus), expected)
