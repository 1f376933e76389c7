"""Market basket analysis. Each report takes distinct (user_id, product_id) purchases."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.baskets import (
    ProductSets,
    build_overlap_edges,
    with_basket_sizes,
)
from shoplake.operators.graphs import connected_components
from shoplake.operators.joins import skew_lookup_join
from shoplake.workspace import materialize

BUNDLE_SIZES = (3, 4)


def build_product_pairs(itemsets: ProductSets) -> DataFrame:
    """Extend single-product itemsets to pairs, with `common_buyers` and each product's buyer count."""
    pairs = (
        itemsets.grow()
        .counts()
        .select(F.col("products")[0], F.col("products")[1], "buyer_count")
    )
    pairs = pairs.toDF("product_a", "product_b", "common_buyers")
    buyer_counts = itemsets.purchases.groupBy("product_id").count()
    for side in "ab":
        pairs = skew_lookup_join(
            pairs,
            buyer_counts.toDF(f"product_{side}", f"buyers_{side}"),
            [f"product_{side}"],
        )
    return pairs.select(
        "product_a", "product_b", "common_buyers", "buyers_a", "buyers_b"
    )


def find_frequent_pairs(purchases: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Find product pairs with at least `min_buyers` common buyers, and their `lift` (observed / expected buyers)."""
    itemsets = ProductSets.singles(purchases, min_buyers)
    total_buyers = itemsets.purchases.agg(
        F.count_distinct("user_id").cast("double")
    ).scalar()
    lift = (
        F.col("common_buyers")
        * total_buyers
        / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    )
    return build_product_pairs(itemsets).withColumn("lift", lift)


def families(purchases: DataFrame) -> DataFrame:
    """Assign each purchased product to a family, identified by the family's smallest product id.

    Families are the connected components of a product graph. Two products share an edge if they have at least
    two common buyers and their buyer sets have a Jaccard similarity of at least 0.2.
    """
    purchases = with_basket_sizes(purchases)
    components = connected_components(
        build_overlap_edges(purchases, min_buyers=2, one_in=5)
    )
    members = materialize(components.toDF("product_id", "component"), "components")
    family_stats = members.groupBy("component").agg(
        F.min("product_id").alias("family_id"), F.count("*").alias("family_size")
    )
    product_ids = purchases.select("product_id").distinct()
    return product_ids.join(
        skew_lookup_join(members, family_stats, ["component"]), "product_id", "left"
    ).select(
        "product_id",
        F.coalesce("family_id", "product_id").alias("family_id"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def find_frequent_bundles(purchases: DataFrame, min_buyers: int = 3) -> DataFrame:
    """Find itemsets of three or four products with at least `min_buyers` buyers, returning one row per member.

    `confidence` is the fraction of buyers of all the other members who also bought this product.
    """
    itemsets = ProductSets.singles(purchases, min_buyers)
    counts_by_size = {}
    while itemsets.size < max(BUNDLE_SIZES):
        itemsets = itemsets.grow().stored()
        counts_by_size[itemsets.size] = itemsets.counts()
    bundles = reduce(DataFrame.union, [counts_by_size[size] for size in BUNDLE_SIZES])
    antecedents = reduce(
        DataFrame.union, [counts_by_size[size - 1] for size in BUNDLE_SIZES]
    ).toDF("others", "other_buyers")
    members = bundles.withColumn("product_id", F.explode("products"))
    members = members.withColumn(
        "others", F.array_remove("products", F.col("product_id"))
    )
    return skew_lookup_join(members, antecedents, ["others"]).select(
        *[
            F.get("products", index).alias(f"product_{index + 1}")
            for index in range(max(BUNDLE_SIZES))
        ],
        "product_id",
        "buyer_count",
        (F.col("buyer_count") / F.col("other_buyers")).alias("confidence"),
    )
