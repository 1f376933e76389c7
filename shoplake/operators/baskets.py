"""Exact frequent itemset mining and product similarity without self-joining the largest baskets.

A shared account may have bought most of the catalogue, so its basket must never be expanded into pairs.
Prefix filtering avoids this. Rank buyers by basket size. If an itemset has at least `s` buyers, the
smallest of them is not among the `s - 1` largest buyers of any of its subsets. Each subset's `s - 1`
largest buyers can therefore be excluded from candidate generation and looked up per candidate afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.cleaning import filter_not_null
from shoplake.operators.joins import blocked_join, skew_lookup_join
from shoplake.operators.ordered import top_per_group, with_running_aggregate
from shoplake.workspace import materialize

# After prefix filtering, large baskets are self-joined in blocks of about this many products, spread across tasks.
BLOCK_SIZE = 256


def get_distinct_purchases(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null (user_id, product_id) pairs in `orders`."""
    return (
        filter_not_null(orders, "user_id", "product_id")
        .select("user_id", "product_id")
        .distinct()
    )


def with_basket_sizes(purchases: DataFrame) -> DataFrame:
    """Add each user's purchase count to distinct `purchases` as `basket_size`, and materialize the result."""
    basket_sizes = purchases.groupBy("user_id").agg(F.count("*").alias("basket_size"))
    return materialize(
        skew_lookup_join(purchases, basket_sizes, ["user_id"]), "purchases"
    )


def build_overlap_edges(
    purchases: DataFrame, min_buyers: int, one_in: int
) -> DataFrame:
    """Return (source, target) edges with the same connected components as the product similarity graph.

    `purchases` must come from `with_basket_sizes`. Two products are similar if they share at least `min_buyers` buyers
    and their Jaccard similarity is at least `1 / one_in`. The threshold is applied during candidate generation (Xiao,
    Wang, Lin and Yu, 2008): with buyers sorted by ascending basket size, the first common buyer must be followed by
    enough buyers in both products. The largest baskets are therefore joined only for products where those baskets
    alone could meet the threshold.
    """
    products = _merge_equivalent_products(purchases, min_buyers, one_in)
    canonical_products = products.filter("product_id = twin").select(
        "product_id", "buyers"
    )
    shared_purchases = materialize(
        purchases.filter("basket_size > 1").join(canonical_products, "product_id"),
        "shared-purchases",
    )
    rank_input = shared_purchases.withColumns(
        {"_negated": -F.col("basket_size"), "_one": F.lit(1)}
    )
    ranked = with_running_aggregate(
        rank_input, ["product_id"], ["_negated", "user_id"], F.sum, "_one", "remaining"
    )
    remaining = F.col("remaining")
    buyer_count = F.col("buyers")
    prefixes = ranked.filter(
        (remaining >= min_buyers) & (one_in * remaining >= buyer_count)
    )
    prefixes = materialize(
        prefixes.select("user_id", "product_id", "buyers", "remaining"), "prefixes"
    )

    def meets_threshold(overlap: Column) -> Column:
        return (overlap >= min_buyers) & (
            (one_in + 1) * overlap >= F.col("source_buyers") + F.col("target_buyers")
        )

    source_prefixes = prefixes.filter((one_in + 1) * remaining >= 2 * buyer_count).toDF(
        "user_id", "source", "source_buyers", "left"
    )
    candidates = (
        blocked_join(
            prefixes.toDF("user_id", "target", "target_buyers", "right"),
            source_prefixes,
            ["user_id"],
        )
        .filter(
            F.struct("source_buyers", "source") < F.struct("target_buyers", "target")
        )
        .filter(meets_threshold(F.least("left", "right")))
        .select("source", "target", "source_buyers", "target_buyers")
        .distinct()
    )
    user_products = shared_purchases.select("user_id", "product_id")
    return (
        candidates.join(user_products.toDF("user_id", "source"), "source")
        .join(
            user_products.toDF("user_id", "target"), ["user_id", "target"], "left_semi"
        )
        .groupBy(*candidates.columns)
        .count()
        .filter(meets_threshold(F.col("count")))
        .select("source", "target")
        .union(products.filter("product_id <> twin").select("product_id", "twin"))
    )


def _merge_equivalent_products(
    purchases: DataFrame, min_buyers: int, one_in: int
) -> DataFrame:
    """Return (product_id, buyers, twin), where `twin` is the smallest ID in a group of equivalent products.

    Equivalent products meet the similarity threshold with each other, and have the same buyer count and the same
    multi-product buyers, compared by a 128-bit fingerprint. They are therefore equally similar to any other product.
    """
    is_multi_product = F.col("basket_size") > 1
    fingerprint_halves = [
        F.bit_xor(F.when(is_multi_product, F.xxhash64(F.lit(seed), "user_id"))).alias(
            f"half{seed}"
        )
        for seed in (1, 2)
    ]
    product_stats = purchases.groupBy("product_id").agg(
        F.count("*").alias("buyers"),
        F.count_if(is_multi_product).alias("shared"),
        *fingerprint_halves,
    )
    is_mergeable = (F.col("shared") >= min_buyers) & (
        (one_in + 1) * F.col("shared") >= 2 * F.col("buyers")
    )
    equivalence_key = F.struct(
        "buyers",
        "half1",
        "half2",
        F.when(~is_mergeable, F.col("product_id")).alias("alone"),
    )
    product_stats = product_stats.select(
        "product_id", "buyers", equivalence_key.alias("kind")
    )
    canonical_ids = product_stats.groupBy("kind").agg(F.min("product_id").alias("twin"))
    return materialize(
        skew_lookup_join(product_stats, canonical_ids, ["kind"]).drop("kind"), "twins"
    )


class ProductSets:
    """Frequent itemsets of `size` products with minimum support `min_buyers`, which must be at least 2.

    `holdings` has one (products, user_id, basket_size) row per itemset and buyer, and may also include
    infrequent itemsets. `products` is sorted. `support_counts` optionally provides (products, buyer_count)
    when that is cheaper than aggregating `holdings`.
    """

    def __init__(
        self,
        holdings: DataFrame,
        purchases: DataFrame,
        size: int,
        min_buyers: int,
        support_counts: DataFrame | None = None,
    ):
        self.holdings = holdings
        self.purchases = purchases
        self.size = size
        self.min_buyers = min_buyers
        self._counted = support_counts

    @classmethod
    def singles(cls, purchases: DataFrame, min_buyers: int) -> "ProductSets":
        """Build single-product itemsets from distinct purchases."""
        sized_purchases = with_basket_sizes(purchases)
        holdings = sized_purchases.select(
            F.array("product_id").alias("products"), "user_id", "basket_size"
        )
        return cls(holdings, sized_purchases, 1, min_buyers)

    def counts(self) -> DataFrame:
        """Return the frequent itemsets as (products, buyer_count)."""
        support_counts = self._counted
        if support_counts is None:
            support_counts = self.holdings.groupBy("products").agg(
                F.count("*").alias("buyer_count")
            )
        return support_counts.filter(F.col("buyer_count") >= self.min_buyers)

    def stored(self) -> "ProductSets":
        """Return a materialized copy, which avoids recomputation when calling both `counts` and `grow`."""
        return ProductSets(
            materialize(self.holdings, "holdings"),
            self.purchases,
            self.size,
            self.min_buyers,
        )

    def grow(self) -> "ProductSets":
        """Build itemsets of `size + 1` by merging pairs that differ only in their last product.

        Each candidate carries the number of baskets it was found in, so support counting needs no second self-join.
        """
        occurrences = self._unions(
            materialize(self._without_largest_buyers(), "small-baskets")
        )
        candidates = occurrences.groupBy(*self._members, "product_id", "set_aside").agg(
            F.count("*").alias("found_in")
        )
        # The arrays are never empty. Plain explode would filter one side of the self-join and prevent shuffle reuse.
        excluded_buyers = candidates.withColumn("user_id", F.explode_outer("set_aside"))
        joined = excluded_buyers.join(
            self.purchases.filter(self._has_more), ["user_id", "product_id"], "left"
        )
        is_matched = F.isnotnull("basket_size")

        products = F.sort_array(F.array(*self._members, "product_id")).alias("products")
        holding_cols = [products, "user_id", "basket_size"]
        holdings = occurrences.select(holding_cols).union(
            joined.filter(is_matched).select(holding_cols)
        )
        support_counts = (
            joined.filter(is_matched | (F.col("found_in") >= self.min_buyers))
            .groupBy(products)
            .agg((F.max("found_in") + F.count_if(is_matched)).alias("buyer_count"))
        )
        return ProductSets(
            holdings, self.purchases, self.size + 1, self.min_buyers, support_counts
        )

    @property
    def _members(self) -> list[str]:
        """Column names for an itemset's products. Scalar columns are cheaper to sort and shuffle than an array."""
        return [f"member_{index}" for index in range(self.size)]

    @property
    def _has_more(self) -> Column:
        """Whether a buyer's basket has enough products to contain a larger itemset."""
        return F.col("basket_size") > self.size

    def _without_largest_buyers(self) -> DataFrame:
        """Exclude each itemset's largest buyers from `holdings`, listing their IDs in `set_aside`, smallest first.

        `threshold` is the smallest basket size among the excluded buyers.
        """
        member_cols = [
            F.col("products")[index].alias(name)
            for index, name in enumerate(self._members)
        ]
        holdings = self.holdings.filter(self._has_more).select(
            *member_cols, "user_id", "basket_size"
        )
        buyer_key = F.struct("basket_size", "user_id")
        by_size = [F.desc("basket_size"), F.desc("user_id")]
        largest_buyers = top_per_group(
            holdings, self._members, by_size, self.min_buyers - 1, "position"
        )
        excluded_buyers = largest_buyers.groupBy(*self._members).agg(
            F.sort_array(F.collect_list(buyer_key)).alias("set_aside")
        )
        return (
            skew_lookup_join(holdings, excluded_buyers, self._members)
            .filter(buyer_key < F.col("set_aside")[0])
            .withColumns(
                {
                    "threshold": F.col("set_aside")[0]["basket_size"],
                    "set_aside": F.col("set_aside.user_id"),
                }
            )
        )

    def _unions(self, holdings: DataFrame) -> DataFrame:
        """Self-join `holdings` to get one row per candidate itemset and buyer present in both parent itemsets.

        Any other buyers of the candidate were excluded by the parent with the lower threshold. That parent supplies
        the member columns and `set_aside`. The other supplies `product_id`, which those buyers may also have bought.
        """
        *prefix_cols, last_col = self._members
        num_blocks = F.ceil(F.col("basket_size") / BLOCK_SIZE)
        # Each pair of blocks in a basket maps to one tile. Both join sides are identical, so the shuffle is reused.
        tiled = (
            holdings.withColumn("block", F.pmod(F.xxhash64(last_col), num_blocks))
            .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
            .withColumn(
                "tile",
                F.least("block", "partner") * num_blocks
                + F.greatest("block", "partner"),
            )
        )
        lower_parent_cols = [f"a.{name}" for name in (*self._members, "set_aside")]
        return (
            tiled.alias("a")
            .join(tiled.alias("b"), ["user_id", "basket_size", *prefix_cols, "tile"])
            .filter(
                "a.block <> b.block OR (a.block = a.partner AND b.block = b.partner)"
            )
            .filter(
                f"(a.threshold, a.set_aside, a.{last_col}) < (b.threshold, b.set_aside, b.{last_col})"
            )
            .select(
                *lower_parent_cols,
                F.col(f"b.{last_col}").alias("product_id"),
                "user_id",
                "basket_size",
            )
        )
