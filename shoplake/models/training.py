"""Shared training utilities: the holdout period and a classifier with a fallback for insufficient training data."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_DAYS = 7


def get_holdout_start(clicks: DataFrame) -> date | None:
    """Return the first day of the archive's last week, which is held out from training and used for prediction."""
    return clicks.agg(
        F.date_sub(F.to_date(F.max("archived_at")), HOLDOUT_DAYS - 1)
    ).first()[0]


def with_class_probabilities(
    train_df: DataFrame, scoring_df: DataFrame, num_classes: int
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add its class probabilities to `scoring_df` as `chances`.

    Both inputs need a `features` vector, and `train_df` needs a `label` from 0 to `num_classes - 1`. Falls back to
    smoothed class frequencies if the training data has fewer than two classes.
    """
    class_counts = train_df.agg(
        *[F.count_if(F.col("label") == label) for label in range(num_classes)]
    ).first()
    if sum(count > 0 for count in class_counts) < 2:
        return scoring_df.withColumn(
            "chances",
            F.lit(
                [
                    (count + 1) / (sum(class_counts) + num_classes)
                    for count in class_counts
                ]
            ),
        )
    model = LogisticRegression(
        regParam=0.005, maxIter=50, tol=1e-4, probabilityCol="_chances"
    ).fit(train_df)
    unseen_class_padding = F.array_repeat(F.lit(0.0), num_classes - model.numClasses)
    probabilities = F.concat(vector_to_array("_chances"), unseen_class_padding)
    return model.transform(scoring_df).select(
        *scoring_df.columns, probabilities.alias("chances")
    )
