"""Product recommendations using label propagation on the buyer-product purchase graph.

Each product starts with its own label. A buyer's preferences are a weighted mixture of their products' labels, and a
product's labels are a mixture of its buyers'. Iterating makes similar buyers converge on common labels. Each label
then gets a ranking of the products its buyers purchased. A product's score is its weighted share in the rankings of
the buyer's labels, plus its share of all purchases. All purchases are used, regardless of basket size. There is no
product self-join or buyer-catalogue cross join: the cost is a constant number of rows per purchase.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.baskets import with_basket_sizes
from shoplake.operators.joins import blocked_join, skew_lookup_join
from shoplake.operators.ordered import top_per_group, with_running_aggregate
from shoplake.workspace import materialize

NUM_RECOMMENDATIONS = 10

# Maximum labels per buyer or product. Controls model capacity, like the rank of a matrix factorisation.
MAX_LABELS = 8
PROPAGATION_STEPS = 2

# Each label's product ranking is stored and joined in pages of this size.
PAGE_SIZE = 32

# Candidate scoring is salted, with one bucket (task) per this many of a buyer's purchases.
PURCHASES_PER_PART = 1000

# Sentinel label for the global best-seller ranking. All other labels are non-negative.
_GLOBAL_LABEL = -1

_USER_PRODUCT_KEY = ["user_id", "product_id"]


class HitRates(NamedTuple):
    """Hit rates of the model and the best-seller baseline, over the `users` who later bought a new product."""

    users: int
    model: float | None
    best_sellers: float | None


def _normalize_top_labels(
    label_weights: DataFrame, id_col: str, labels: int
) -> DataFrame:
    """Keep the top labels per ID and normalise their weights to sum to 1. Ties break by label so groups converge."""
    summed = label_weights.groupBy(id_col, "label").agg(
        F.sum("weight").cast("float").alias("weight")
    )
    top_labels = top_per_group(
        summed, [id_col], [F.desc("weight"), "label"], labels, "place"
    )
    weight = F.col("weight") / F.sum("weight").over(Window.partitionBy(id_col))
    return top_labels.select(id_col, "label", weight.alias("weight"))


def compute_buyer_preferences(
    purchases: DataFrame, labels: int = MAX_LABELS, num_steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Run label propagation on materialized, distinct purchases and return (user_id, label, weight)."""
    initial_label = {
        "label": F.shiftrightunsigned(F.xxhash64("product_id"), 1),
        "weight": F.lit(1.0),
    }
    preferences = _normalize_top_labels(
        purchases.withColumns(initial_label), "user_id", labels
    )
    for _ in range(num_steps - 1):
        product_labels = _normalize_top_labels(
            skew_lookup_join(purchases, preferences, ["user_id"]), "product_id", labels
        )
        preferences = _normalize_top_labels(
            skew_lookup_join(purchases, product_labels, ["product_id"]),
            "user_id",
            labels,
        )
    return preferences


def _rank_to_page(rank: Column) -> Column:
    return F.ceil(rank / PAGE_SIZE)


class Recommender:
    """Label propagation recommender trained on distinct (user_id, product_id) purchases."""

    def __init__(self, purchases: DataFrame, count: int = NUM_RECOMMENDATIONS):
        self._count = count
        self._depth = F.col("basket_size") + count
        self._purchases = with_basket_sizes(purchases)
        buyers = self._purchases.select("user_id", "basket_size").distinct()
        global_preferences = buyers.withColumns(
            {"label": F.lit(_GLOBAL_LABEL), "weight": F.lit(1.0)}
        )
        self._tastes = materialize(
            compute_buyer_preferences(self._purchases)
            .join(buyers, "user_id")
            .unionByName(global_preferences),
            "tastes",
        )

        by_label_product = self._purchases.join(self._tastes, "user_id").groupBy(
            "label", "product_id"
        )
        product_weights = by_label_product.agg(F.sum("weight").alias("mass"))
        total_weight = F.sum(F.col("weight") * F.col("basket_size"))
        label_totals = self._tastes.groupBy("label").agg(
            total_weight.alias("total"), F.max(self._depth).alias("deepest")
        )
        share = (F.col("mass") / F.col("total")).cast("float")
        shares = skew_lookup_join(product_weights, label_totals, ["label"]).select(
            "label", "product_id", "deepest", share.alias("share")
        )
        entries = materialize(shares, "shares").withColumns(
            {"_negated": -F.col("share"), "_one": F.lit(1)}
        )
        ranked = with_running_aggregate(
            entries, ["label"], ["_negated", "product_id"], F.sum, "_one", "chart_rank"
        )
        pages = ranked.filter("chart_rank <= deepest").groupBy(
            "label", _rank_to_page(F.col("chart_rank")).alias("page")
        )
        page_entries = F.collect_list(F.struct("chart_rank", "product_id", "share"))
        self._charts = materialize(pages.agg(page_entries.alias("entries")), "charts")

    def suggest(self) -> DataFrame:
        """Return each buyer's top unpurchased products as (user_id, suggestion_rank, product_id, score)."""
        return self._best_unbought(self._tastes)

    def hit_rates(
        self, recommendations: DataFrame, later_purchases: DataFrame
    ) -> HitRates:
        """Evaluate `recommendations` and a best-seller baseline against known buyers' new purchases."""
        new_purchases = later_purchases.join(
            self._purchases, _USER_PRODUCT_KEY, "left_anti"
        )
        new_purchases = materialize(
            skew_lookup_join(
                new_purchases, self._purchases.select("user_id").distinct(), ["user_id"]
            ),
            "new-purchases",
        )
        global_preferences = self._tastes.filter(F.col("label") == _GLOBAL_LABEL)
        best_sellers = self._best_unbought(
            global_preferences.join(
                new_purchases.select("user_id").distinct(), "user_id"
            )
        )
        for name, recommended in (
            ("model", recommendations),
            ("best_sellers", best_sellers),
        ):
            new_purchases = new_purchases.join(
                recommended.select(*_USER_PRODUCT_KEY, F.lit(1).alias(name)),
                _USER_PRODUCT_KEY,
                "left",
            ).fillna(0, name)
        hits = new_purchases.groupBy("user_id").agg(
            F.max("model").alias("model"), F.max("best_sellers").alias("best_sellers")
        )
        return HitRates(
            *hits.agg(F.count("*"), F.avg("model"), F.avg("best_sellers")).first()
        )

    def _chart_toppers(self, preferences: DataFrame) -> DataFrame:
        """Return enough top candidates per buyer and label to fill the list even if past purchases rank highest.

        Preferences are joined to whole pages, which are exploded afterwards. Hot pages are spread across tasks.
        """
        required_pages = preferences.withColumn(
            "page", F.explode(F.sequence(F.lit(1), _rank_to_page(self._depth)))
        )
        pages = blocked_join(self._charts, required_pages, ["label", "page"])
        entries = pages.select("user_id", "basket_size", "weight", F.inline("entries"))
        return entries.filter(F.col("chart_rank") <= self._depth)

    def _best_unbought(self, preferences: DataFrame) -> DataFrame:
        """Score candidates and exclude past purchases in one shuffle. Only each partition's top rows are reshuffled."""
        salt = F.pmod(
            F.xxhash64("product_id"), F.ceil(F.col("basket_size") / PURCHASES_PER_PART)
        ).alias("part")
        weighted_share = (F.col("weight") * F.col("share")).alias("points")
        candidates = self._chart_toppers(preferences).select(
            *_USER_PRODUCT_KEY, salt, weighted_share, F.lit(False).alias("bought")
        )
        purchased = self._purchases.select(
            *_USER_PRODUCT_KEY,
            salt,
            F.lit(0.0).alias("points"),
            F.lit(True).alias("bought")
        )
        unpurchased = (
            candidates.unionByName(purchased)
            .repartition("user_id", "part")
            .groupBy(*_USER_PRODUCT_KEY, "part")
            .agg(
                F.round(F.sum("points"), 12).alias("score"),
                F.bool_or("bought").alias("bought"),
            )
            .filter(~F.col("bought"))
        )
        ranked = top_per_group(
            unpurchased,
            ["user_id"],
            [F.desc("score"), "product_id"],
            self._count,
            "suggestion_rank",
        )
        return ranked.select("user_id", "suggestion_rank", "product_id", "score")
