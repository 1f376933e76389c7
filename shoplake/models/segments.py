"""Clusters buyers by order count, revenue and category count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.sales import aggregate_sales, sales_rollup_exprs
from shoplake.workspace import materialize


def segment_buyers(
    order_fact: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each buyer's orders, revenue and category count, with a k-means `segment` on their standardised logs.

    Segments are numbered from 0 in ascending order of revenue, so segment IDs are comparable across runs.
    """
    category_sales = aggregate_sales(order_fact, "user_id", "category")
    category_count = F.count("*").cast("int").alias("category_count")
    buyers = materialize(
        category_sales.groupBy("user_id").agg(*sales_rollup_exprs(), category_count),
        "buyers",
    )

    log_features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("revenue", "order_count", "category_count")
    ]
    feature_stats = buyers.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return buyers.withColumn("segment", F.lit(0))
    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats)
    ]
    features_df = buyers.withColumn("features", array_to_vector(F.array(*scaled)))

    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *buyers.columns, F.get(segment_ids, "prediction").alias("segment")
    )
