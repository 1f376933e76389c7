"""Tests that evaluate the models against held-out data and simple baselines, and check for target leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplake.functions.times import day_start
from shoplake.models import queries
from shoplake.models.categories import impute_categories
from shoplake.models.forecast import hourly_forecast
from shoplake.models.recommendations import Recommender
from shoplake.models.returns import return_chances
from shoplake.operators.baskets import get_distinct_purchases
from shoplake.schemas import CATEGORIES
from shoplake.sources.raw_tables import read_latest_shop_snapshot, read_table
from shoplake.sql_definitions import load_definition
from tests.support import (
    assert_rows,
    collect_arrow,
    make_df,
    collect_rows,
    sample_shop_dir,
    sql_rows,
)

CUTOFF = "(SELECT max(archived_at)::DATE - 6 FROM click_history)"
PURCHASE_COLUMNS = {"user_id": "string", "product_id": "string"}


@pytest.fixture(scope="module")
def large_shop() -> str:
    return sample_shop_dir("sf0.1")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_baskets(shop_dir: str, snapshot_agg: str) -> dict[str, set[str]]:
    sql = f"""SELECT user_id, list(product_id) FROM order_snapshots
              WHERE snapshot_date = (SELECT {snapshot_agg}(snapshot_date) FROM order_snapshots)
                  AND user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY user_id"""
    return {user: set(products) for user, products in sql_rows(shop_dir, sql)}


def get_validated_suggestions(spark, shop_dir: str) -> dict[str, set[str]]:
    baskets = get_baskets(shop_dir, "min")
    suggestions_by_user = defaultdict(list)
    catalog = set().union(*baskets.values())
    for user, *suggestion in sorted(
        collect_rows(queries.product_recommendations(spark, shop_dir))
    ):
        suggestions_by_user[user].append(suggestion)
    assert set(suggestions_by_user) == {
        user for user in baskets if len(baskets[user]) < len(catalog)
    }
    for user, suggestions in suggestions_by_user.items():
        ranks, products, scores = zip(*suggestions)
        assert ranks == tuple(range(1, min(10, len(catalog) - len(baskets[user])) + 1))
        assert len((set(products) & catalog) - baskets[user]) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
    return {
        user: {product for _, product, _ in suggestions}
        for user, suggestions in suggestions_by_user.items()
    }


def test_suggestions_are_limited_to_unpurchased_products(spark, shops):
    assert min(map(len, get_validated_suggestions(spark, shops["odd"]).values())) < 10


def test_suggestions_outperform_best_seller_baseline(spark, large_shop):
    suggestions = get_validated_suggestions(spark, large_shop)
    train_baskets = get_baskets(large_shop, "min")
    buyer_counts = Counter(
        product for basket in train_baskets.values() for product in basket
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = Counter()
    for user, test_basket in get_baskets(large_shop, "max").items():
        if user in train_baskets:
            best_sellers = islice(
                (
                    product
                    for product in ranked_products
                    if product not in train_baskets[user]
                ),
                10,
            )
            hits.update(
                model=bool(test_basket & suggestions[user]),
                baseline=bool(test_basket.intersection(best_sellers)),
            )
    assert hits["model"] > hits["baseline"] > 0


@pytest.mark.parametrize(("basket_size", "group_size"), [(5, 25), (51, 60), (200, 215)])
def test_recommender_finds_preference_clusters_across_basket_sizes_despite_full_catalog_buyers(
    spark, basket_size, group_size
):
    rng, train_rows, test_rows = Random(0), [], []
    groups = [[f"p{group}-{i}" for i in range(group_size)] for group in range(10)]
    for user in range(600):
        held_out, *basket = [
            (f"u{user}", product)
            for product in rng.sample(groups[user % 10], basket_size + 1)
        ]
        train_rows += basket
        test_rows.append(held_out)
    train_rows += [
        (guest, product)
        for guest in ("g1", "g2", "g3")
        for group in groups
        for product in group
    ]
    recommender = Recommender(make_df(spark, PURCHASE_COLUMNS, train_rows))
    hit_rates = recommender.hit_rates(
        recommender.suggest(), make_df(spark, PURCHASE_COLUMNS, test_rows)
    )
    assert hit_rates.users == 600 and hit_rates.model > max(
        0.4, 5 * hit_rates.best_sellers
    )


def test_recommender_scales_to_multiple_full_catalog_buyers(spark):
    guests_df = spark.range(30_000).select(
        F.explode(F.lit(["g1", "g2", "g3"])), F.concat(F.lit("p"), "id")
    )
    purchases_df = guests_df.toDF(*PURCHASE_COLUMNS).union(
        make_df(spark, PURCHASE_COLUMNS, [("u", "p1"), ("u", "p2"), ("v", "p1")])
    )
    suggestions = collect_rows(Recommender(purchases_df).suggest().drop("score"))
    assert len(suggestions) == 20 and ("v", 1, "p2") in suggestions


def test_segments_have_low_within_cluster_variance(spark, large_shop):
    buyers_pdf = collect_arrow(queries.customer_segments(spark, large_shop)).to_pandas()
    log_features = np.log1p(
        buyers_pdf[["order_count", "revenue", "category_count"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = features.groupby(buyers_pdf.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(buyers_pdf)), buyers_pdf.segment].sum()
        <= 0.4 * (features.to_numpy() ** 2).sum()
    )


def test_segment_features_match_sql_for_every_buyer(spark, shops):
    fact_sql = load_definition("current_order_fact")
    expected_sql = f"SELECT user_id, count(*), sum(total_amount), count(DISTINCT category) FROM ({fact_sql}) GROUP BY user_id"
    assert_rows(
        queries.customer_segments(spark, shops["odd"]).drop("segment"),
        sql_rows(shops["odd"], expected_sql),
    )


def test_checkout_propensity_meets_auc_and_calibration_thresholds(spark, large_shop):
    sessions_pdf = collect_arrow(
        queries.session_checkout_propensity(spark, large_shop)
    ).to_pandas()
    assert area_under_roc(sessions_pdf.checked_out, sessions_pdf.probability) >= 0.6
    assert sessions_pdf.probability.mean() == pytest.approx(
        sessions_pdf.checked_out.mean(), abs=0.1
    )


def test_checkout_propensity_scores_exactly_the_eligible_sessions_of_last_week(
    spark, shops
):
    expected_sql = f"""
        WITH sessions AS (
            SELECT userid, min(event_timestamp) AS started,
                list(action IS NOT DISTINCT FROM 'checkout' ORDER BY event_timestamp, record_id) AS paid
            FROM ({load_definition("session_clicks")}) GROUP BY userid, session_no
        )
        SELECT userid, started, list_bool_or(paid) FROM sessions
        WHERE len(paid) >= 3 AND NOT list_bool_or(paid[:3]) AND started >= {CUTOFF}"""
    for shop_dir in (shops["odd"], shops["sample"]):
        expected = sql_rows(shop_dir, expected_sql)
        assert expected
        assert_rows(
            queries.session_checkout_propensity(spark, shop_dir).drop("probability"),
            expected,
        )


def test_return_prediction_meets_auc_and_calibration_thresholds(spark, large_shop):
    visitors_pdf = collect_arrow(
        queries.visitor_return_prediction(spark, large_shop)
    ).to_pandas()
    assert area_under_roc(visitors_pdf.came_back, visitors_pdf.probability) >= 0.7
    assert visitors_pdf.probability.mean() == pytest.approx(
        visitors_pdf.came_back.mean(), abs=0.15
    )


def test_return_prediction_scores_exactly_the_visitors_seen_before_cutoff(spark, shops):
    expected_sql = f"""
        SELECT userid, count(*) FILTER (past), count(DISTINCT archived_at::DATE) FILTER (past), NOT bool_and(past)
        FROM (SELECT *, archived_at < {CUTOFF} AS past FROM click_history WHERE userid IS NOT NULL)
        GROUP BY userid HAVING bool_or(past)"""
    scored_df = queries.visitor_return_prediction(spark, shops["odd"]).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_rows(scored_df.drop("probability"), sql_rows(shops["odd"], expected_sql))


def test_forecast_outperforms_hourly_mean_baseline(spark, large_shop):
    counts_sql = f"""SELECT action, date_trunc('hour', event_timestamp), count(*) FROM click_history
                 WHERE event_timestamp >= {CUTOFF} GROUP BY ALL"""
    means_sql = f"""SELECT action, count(*) / 504 FROM click_history
                WHERE event_timestamp >= {CUTOFF} - 21 AND event_timestamp < {CUTOFF} GROUP BY action"""
    actual_counts = {
        (action, hour): count
        for action, hour, count in sql_rows(large_shop, counts_sql)
    }
    pdf = collect_arrow(queries.hourly_traffic_forecast(spark, large_shop)).to_pandas()
    baseline = pdf.action.map(dict(sql_rows(large_shop, means_sql)))
    assert len(pdf) == 504 and (pdf.forecast >= 0).all()
    assert list(pdf.actual_count) == [
        actual_counts.get(key, 0) for key in zip(pdf.action, pdf.hour_start)
    ]
    assert (pdf.forecast - pdf.actual_count).abs().sum() <= 0.8 * (
        baseline - pdf.actual_count
    ).abs().sum()


def test_forecast_uses_fifth_week_of_history_and_is_robust_to_outlier_timestamps(spark):
    def forecast_total(fifth_week_rate: int, num_outliers: int = 0) -> float:
        hours_ago = [
            hour
            for hour in range(1, 5 * 168 + 1)
            for _ in range(fifth_week_rate if hour > 4 * 168 else 2)
        ]
        hours_ago += range(5 * 168 + 1, 5 * 168 + 1 + 24 * num_outliers, 24)
        rows = [
            ("view_item", datetime(2025, 3, 24) - timedelta(hours=hour))
            for hour in hours_ago
        ]
        clicks_df = make_df(
            spark, {"action": "string", "event_timestamp": "timestamp"}, rows
        )
        return (
            hourly_forecast(clicks_df, date(2025, 3, 24))
            .agg(F.sum("forecast"))
            .first()[0]
        )

    assert forecast_total(2) == pytest.approx(2 * 168)
    assert forecast_total(2, num_outliers=400) == pytest.approx(2 * 168, rel=0.01)
    assert forecast_total(5) > 1.1 * 2 * 168


def test_forecast_is_robust_to_single_hour_traffic_spike(spark):
    def compute_forecast(clicks_df) -> pd.Series:
        return (
            collect_arrow(hourly_forecast(clicks_df, cutoff))
            .to_pandas()
            .set_index(["action", "hour_start"])
            .forecast
        )

    cutoff = date(2025, 3, 24)
    clicks_df = read_table(spark, sample_shop_dir("sf0.01"), "click_history").select(
        "action", "event_timestamp"
    )
    spike_df = spark.range(1_000_000).select(
        F.lit("checkout"), day_start(date(2025, 3, 12))
    )
    baseline = compute_forecast(clicks_df)
    assert (
        compute_forecast(clicks_df.union(spike_df)) - baseline
    ).abs().sum() < 0.01 * baseline.sum()


@pytest.mark.parametrize(
    ("model", "outcome"),
    [(hourly_forecast, "actual_count"), (return_chances, "came_back")],
)
def test_target_week_does_not_leak_into_predictions(spark, shops, model, outcome):
    def predict(clicks_df) -> dict:
        return {
            row[:-1]: row[-1]
            for row in collect_rows(model(clicks_df, cutoff).drop(outcome))
        }

    cutoff = date(2025, 3, 24)
    clicks_df = read_table(spark, shops["sample"], "click_history")
    history_df = clicks_df.where(
        F.least("archived_at", "event_timestamp") < day_start(cutoff)
    )
    assert predict(clicks_df) == pytest.approx(predict(history_df))


def test_category_imputation_outperforms_majority_class_baseline(spark, large_shop):
    products_pdf = collect_arrow(
        queries.product_category_imputation(spark, large_shop)
    ).to_pandas()
    labeled_pdf = products_pdf.dropna(subset="known_category")
    assert (
        products_pdf.product_id.is_unique
        and labeled_pdf.product_id.str.endswith("0").all()
    )
    assert set(products_pdf.predicted_category) == set(CATEGORIES)
    baseline_accuracy = labeled_pdf.known_category.value_counts(normalize=True).max()
    assert (
        labeled_pdf.known_category == labeled_pdf.predicted_category
    ).mean() >= baseline_accuracy + 0.1


def test_held_out_categories_do_not_leak_into_predictions(spark, shops):
    def predict(products_df) -> list[tuple]:
        return sorted(
            collect_rows(
                impute_categories(
                    products_df, get_distinct_purchases(shop.orders), is_held_out
                ).drop("known_category")
            )
        )

    shop = read_latest_shop_snapshot(spark, shops["odd"])
    is_held_out = F.col("product_id").rlike("[05]$")
    relabeled_df = shop.products.withColumn(
        "category", F.when(is_held_out, "books").otherwise(F.col("category"))
    )
    assert predict(shop.products) == predict(relabeled_df)
