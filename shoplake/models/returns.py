"""Predicts which known visitors will return within a week."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.models.training import HOLDOUT_DAYS, with_class_probabilities
from shoplake.operators.cleaning import filter_not_null
from shoplake.workspace import materialize


def return_chances(clicks: DataFrame, cutoff: date | None) -> DataFrame:
    """Predict the return probability of each visitor seen before `cutoff`, with the actual outcome in `came_back`.

    The model is trained with the cutoff moved back one week, so all training labels are known by `cutoff`.
    """
    by_day = filter_not_null(clicks, "userid").groupBy(
        "userid", F.to_date("archived_at").alias("day")
    )
    daily_activity = materialize(
        by_day.agg(F.count("*").alias("events")), "visitor-days"
    )
    holdout_start = F.lit(cutoff).cast("date")
    train_features = _build_visitor_features(
        daily_activity.filter(F.col("day") < holdout_start),
        F.date_sub(holdout_start, HOLDOUT_DAYS),
    )
    train_df = train_features.withColumn("label", F.col("came_back").cast("double"))
    return with_class_probabilities(
        train_df, _build_visitor_features(daily_activity, holdout_start), 2
    ).select(
        "userid",
        "past_events",
        "past_active_days",
        "came_back",
        F.col("chances")[1].alias("probability"),
    )


def _build_visitor_features(daily_activity: DataFrame, as_of_date: Column) -> DataFrame:
    """Build per-visitor features from rates and recent counts, which are comparable across history lengths."""
    days_ago = F.datediff(as_of_date, "day")
    past_days_ago = F.when(days_ago > 0, days_ago)
    active_days = F.count(past_days_ago)
    event_count = F.sum(F.when(days_ago > 0, F.col("events")))
    features = F.array(
        F.log(F.min(past_days_ago)),
        active_days / F.max(past_days_ago),
        F.log(F.try_divide(event_count, active_days)),
        F.log1p(F.count_if(past_days_ago <= HOLDOUT_DAYS)),
        F.log1p(F.count_if(past_days_ago <= 2 * HOLDOUT_DAYS)),
    )
    visitors = daily_activity.groupBy("userid").agg(
        event_count.alias("past_events"),
        active_days.cast("int").alias("past_active_days"),
        F.bool_or(days_ago <= 0).alias("came_back"),
        features.alias("features"),
    )
    return visitors.filter("past_active_days > 0").withColumn(
        "features", array_to_vector("features")
    )
