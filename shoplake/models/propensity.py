"""Predicts from a session's first three clicks whether it will reach a checkout."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import day_start, micros_between
from shoplake.functions.urls import path_segments
from shoplake.models.training import with_class_probabilities
from shoplake.operators.cleaning import filter_not_null
from shoplake.operators.ordered import top_per_group
from shoplake.operators.sessions import (
    CLICK_ORDER,
    merge_partial_sessions,
    assign_session_numbers,
    aggregate_partial_sessions,
    session_time_bucket,
)
from shoplake.schemas import CHECKOUT
from shoplake.workspace import materialize

OPENING_CLICKS = 3
NUM_HASHED_FEATURES = 1024


def get_undecided_sessions(clicks: DataFrame) -> DataFrame:
    """Return sessions that start with three non-checkout clicks (`opening`), with any later `checkout_at`."""
    checkout_at = F.min(
        F.when(F.col("action") == CHECKOUT, F.col("event_timestamp"))
    ).alias("checkout_at")
    bucketed = filter_not_null(clicks, "userid", "event_timestamp").withColumn(
        "slot", session_time_bucket()
    )
    first_clicks = (
        top_per_group(
            bucketed, ["userid", "slot"], CLICK_ORDER, OPENING_CLICKS, "position"
        )
        .groupBy("userid", "slot")
        .agg(F.collect_list(F.struct(*CLICK_ORDER, "url", "action")).alias("opening"))
    )
    sessions = merge_partial_sessions(
        assign_session_numbers(
            aggregate_partial_sessions(clicks, checkout_at).join(
                first_clicks, ["userid", "slot"]
            )
        ),
        F.min("checkout_at").alias("checkout_at"),
        F.slice(
            F.sort_array(F.flatten(F.collect_list("opening"))), 1, OPENING_CLICKS
        ).alias("opening"),
    )
    has_early_checkout = F.exists(
        "opening", lambda click: click["action"].eqNullSafe(CHECKOUT)
    )
    return sessions.filter((F.size("opening") == OPENING_CLICKS) & ~has_early_checkout)


def predict_checkout_propensity(clicks: DataFrame, cutoff: date | None) -> DataFrame:
    """Score the undecided sessions that start on or after `cutoff`, training only on events before it.

    The features are the action and site section of each of the first three clicks, and the time they span.
    """
    first_clicks = F.col("opening")
    prediction_time = first_clicks[OPENING_CLICKS - 1]["event_timestamp"]
    features = {
        "log_seconds": F.log1p(micros_between("session_start", prediction_time) / 1e6)
    }
    for index in range(OPENING_CLICKS):
        features[f"action_{index}"] = first_clicks[index]["action"]
        features[f"section_{index}"] = F.get(
            path_segments(first_clicks[index]["url"]), 0
        )
    features_df = (
        get_undecided_sessions(clicks)
        .withColumns({**features, "opened_at": prediction_time})
        .drop("opening")
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    sessions = hasher.transform(materialize(features_df, "sessions"))

    start = day_start(cutoff)
    label = F.when(F.col("checkout_at") < start, 1.0).otherwise(0.0)
    training = sessions.filter(F.col("opened_at") < start).withColumn("label", label)
    return with_class_probabilities(
        training, sessions.filter(F.col("session_start") >= start), 2
    ).select(
        "userid",
        "session_start",
        F.isnotnull("checkout_at").alias("checked_out"),
        F.col("chances")[1].alias("probability"),
    )
