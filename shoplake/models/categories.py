"""Imputes product categories from prices and purchase history, so orders are not dropped for a missing category."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.models.training import with_class_probabilities
from shoplake.operators.cleaning import filter_not_null
from shoplake.operators.joins import skew_lookup_join
from shoplake.schemas import CATEGORIES
from shoplake.workspace import materialize

_LABELS = range(len(CATEGORIES))


def impute_categories(
    products: DataFrame, purchases: DataFrame, held_out: Column
) -> DataFrame:
    """Return a `predicted_category` for `held_out` products and those with a missing, invalid or conflicting category.

    Held-out products keep their `known_category` for evaluation; it is never used in training.
    """
    category = F.min("category")
    price = F.col("price")
    catalogue = (
        filter_not_null(products, "product_id")
        .groupBy("product_id")
        .agg(
            F.when(
                (category == F.max("category")) & category.isin(*CATEGORIES), category
            ).alias("known_category"),
            F.avg(F.when((price > 0) & (price < float("inf")), F.log(price))).alias(
                "log_price"
            ),
        )
    )
    label = F.when(
        ~held_out,
        F.array_position(F.lit(list(CATEGORIES)), F.col("known_category")) - 1,
    )
    labelled = materialize(
        catalogue.withColumn("label", label.cast("double")), "catalogue"
    )
    enriched = materialize(
        labelled.join(_compute_buyer_votes(purchases, labelled), "product_id", "left"),
        "products",
    )

    votes = [F.coalesce(f"votes_{label}", F.lit(0.0)) for label in _LABELS]
    features = [
        F.coalesce("log_price", F.lit(0.0)),
        F.isnull("log_price").cast("double"),
    ]
    features += [vote / (sum(votes) + 1) for vote in votes]
    dataset = enriched.withColumn("features", array_to_vector(F.array(*features)))
    scored = with_class_probabilities(
        filter_not_null(dataset, "label"),
        dataset.filter("label IS NULL"),
        len(CATEGORIES),
    )
    argmax_position = F.array_position("chances", F.array_max("chances")).cast("int")
    predicted = F.element_at(F.lit(list(CATEGORIES)), argmax_position)
    return scored.select(
        "product_id", "known_category", predicted.alias("predicted_category")
    )


def _compute_buyer_votes(purchases: DataFrame, labelled: DataFrame) -> DataFrame:
    """Sum category votes per product. Each buyer's vote is split across the categories of their other purchases."""
    labelled_purchases = materialize(
        purchases.join(labelled.select("product_id", "label"), "product_id"), "bought"
    )
    category_counts = [
        F.count_if(F.col("label") == label).alias(f"bought_{label}")
        for label in _LABELS
    ]
    user_counts = labelled_purchases.groupBy("user_id").agg(*category_counts)
    other_counts = [
        F.col(f"bought_{label}") - F.col("label").eqNullSafe(label).cast("int")
        for label in _LABELS
    ]
    votes = [
        F.sum(F.try_divide(other_counts[label], sum(other_counts))).alias(
            f"votes_{label}"
        )
        for label in _LABELS
    ]
    return (
        skew_lookup_join(labelled_purchases, user_counts, ["user_id"])
        .groupBy("product_id")
        .agg(*votes)
    )
