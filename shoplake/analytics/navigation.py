"""Reports on the site's navigation graph, where nodes are pages and edges are observed page transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators import graphs
from shoplake.operators.cleaning import filter_not_null
from shoplake.operators.joins import skew_lookup_join
from shoplake.operators.sessions import get_page_transitions, with_next_click
from shoplake.schemas import CHECKOUT
from shoplake.workspace import materialize


def compute_page_transitions(clicks: DataFrame) -> DataFrame:
    """Count transitions and distinct users per page pair, with the share of the source page's outgoing transitions."""
    edges = (
        get_page_transitions(clicks)
        .groupBy("from_url", "to_url")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("userid").alias("user_count"),
        )
    )
    edges = materialize(edges, "links")
    outgoing_totals = edges.groupBy("from_url").agg(
        F.sum("move_count").alias("leaving")
    )
    share = (F.col("move_count") / F.col("leaving")).alias("move_share")
    return skew_lookup_join(edges, outgoing_totals, ["from_url"]).select(
        *edges.columns, share
    )


def compute_page_scores(
    clicks: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every page that appears in a transition, weighting edges by transition count."""
    edges = (
        get_page_transitions(clicks)
        .groupBy("from_url", "to_url")
        .count()
        .toDF("source", "target", "weight")
    )
    return graphs.page_rank(edges, iterations, damping).toDF("url", "score")


def compute_click_depths(clicks: DataFrame) -> DataFrame:
    """Compute each page's shortest-path depth and predecessor from the most viewed page; null if unreachable."""
    pages = materialize(
        filter_not_null(clicks, "userid", "url", "event_timestamp")
        .groupBy("url")
        .count(),
        "pages",
    )
    start_node = (
        pages.orderBy(F.desc("count"), "url")
        .limit(1)
        .select(F.col("url").alias("node"))
    )
    edges = (
        get_page_transitions(clicks)
        .select("from_url", "to_url")
        .distinct()
        .toDF("source", "target")
    )
    paths = graphs.shortest_paths(edges, start_node).toDF(
        "url", "depth", "previous_url"
    )
    return pages.select("url").join(paths, "url", "left")


def compute_checkout_probability(clicks: DataFrame, max_steps: int = 10) -> DataFrame:
    """Compute the probability of reaching a checkout from each page within `max_steps` further clicks.

    Navigation is modelled as a Markov chain: observed transition probabilities depend only on the current page.
    """
    flagged_clicks = clicks.withColumn(
        "is_checkout", F.col("action").eqNullSafe(CHECKOUT)
    )
    visits = with_next_click(flagged_clicks, "url", "is_checkout").filter(
        "NOT is_checkout"
    )
    target_url = F.when(~F.col("next_is_checkout"), F.col("next_url"))
    transitions = visits.groupBy(
        F.col("url").alias("source"), target_url.alias("target")
    ).agg(F.count("*").alias("weight"), F.count_if("next_is_checkout").alias("hits"))
    return graphs.hitting_probability(transitions, max_steps).toDF(
        "url", "visit_count", "reach_probability"
    )
