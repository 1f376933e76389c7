"""Tests that recommender shuffle volume is bounded and results are independent of how the work is partitioned."""

import re
from random import Random

from shoplake.models import recommendations
from shoplake.models.recommendations import MAX_LABELS, NUM_RECOMMENDATIONS, Recommender
from shoplake.session import overridden
from tests.support import assert_rows, make_df, collect_rows

NUM_BUYERS = 300
BASKET_SIZE = 10


def purchases(spark):
    rng = Random(0)
    rows = [
        (f"u{user}", f"p{product}")
        for user in range(NUM_BUYERS)
        for product in rng.sample(range(400), BASKET_SIZE)
    ]
    return make_df(spark, {"user_id": "string", "product_id": "string"}, rows)


def test_candidates_are_shuffled_once(spark, capsys):
    recommender = Recommender(purchases(spark))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        suggestions_df = recommender.suggest()
        assert len(suggestions_df.collect()) == NUM_BUYERS * NUM_RECOMMENDATIONS
        suggestions_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    num_candidates = NUM_BUYERS * (MAX_LABELS + 1) * (BASKET_SIZE + NUM_RECOMMENDATIONS)
    assert num_candidates < sum(map(float, shuffle_row_counts)) < 1.5 * num_candidates


def test_suggestions_are_independent_of_page_and_part_size(spark, monkeypatch):
    expected = collect_rows(Recommender(purchases(spark)).suggest())
    monkeypatch.setattr(recommendations, "PAGE_SIZE", 3)
    monkeypatch.setattr(recommendations, "PURCHASES_PER_PART", 2)
    assert_rows(Recommender(purchases(spark)).suggest(), expected)
