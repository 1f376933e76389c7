"""Bootstrapping on a co-occurrence graph of lexical patterns and instances (Agichtein and Gravano, 2000).

Confidence propagates from known instances to their patterns, and from high-confidence patterns to unlabelled
instances. Every step is a join and a pre-aggregated group-by over distinct edges, so very frequent patterns
and heavily duplicated texts do not cause task skew.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored
from shoplake.operators.joins import skew_lookup_join

# The `kind` of a negative seed. It lowers the confidence of its patterns and is never propagated.
COUNTEREXAMPLE = "counterexample"


@dataclass(frozen=True)
class BootstrapSettings:
    """Iteration limit and thresholds for trusting a pattern.

    A pattern's support is the summed confidence of its instances of one kind. Its confidence is that support
    divided by (total weight of its instances + 1), where each unlabelled instance has weight `unknown_weight`.
    """

    iterations: int = 3
    min_support: float = 4.0
    min_confidence: float = 0.8
    unknown_weight: float = 0.2


def discover_instances(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return (value, kind, confidence) for new instances reached from `seeds` through trusted patterns.

    `edges` holds distinct (pattern, value) rows, and `seeds` one (value, kind) row per value; materialize both first.
    Each instance takes the kind and confidence of its best pattern, with ties going to the alphabetically last kind.
    """
    known = seeds.select("value", "kind", F.lit(1.0).alias("confidence"))
    discovered = known.limit(0)
    for _ in range(settings.iterations):
        labelled_edges = edges.join(known, "value", "left")
        unlabelled_edges = labelled_edges.filter(F.col("kind").isNull()).select(
            "pattern", "value"
        )
        candidates = skew_lookup_join(
            unlabelled_edges,
            select_trusted_patterns(labelled_edges, settings),
            ["pattern"],
        )
        best_candidates = candidates.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        new_instances = stored(
            best_candidates.select("value", "best.kind", "best.confidence"), "instances"
        )
        if new_instances.isEmpty():
            break
        known = known.union(new_instances)
        discovered = discovered.union(new_instances)
    return discovered


def select_trusted_patterns(
    labelled_edges: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return (pattern, kind, confidence) for patterns that meet the support and confidence thresholds.

    Each edge has its instance's `kind` and `confidence`, which are null for unlabelled instances.
    """
    weight = F.coalesce("confidence", F.lit(settings.unknown_weight)).cast(
        "decimal(10,6)"
    )
    support_by_kind = labelled_edges.groupBy("pattern", "kind").agg(
        F.sum(weight).alias("support")
    )
    top_kind = F.max(
        F.when(F.col("kind") != COUNTEREXAMPLE, F.struct("support", "kind"))
    )
    return (
        support_by_kind.groupBy("pattern")
        .agg(top_kind.alias("leading"), F.sum("support").alias("total"))
        .withColumn(
            "confidence",
            (F.col("leading.support") / (F.col("total") + 1)).cast("double"),
        )
        .filter(
            (F.col("leading.support") >= settings.min_support)
            & (F.col("confidence") >= settings.min_confidence)
        )
        .select("pattern", "leading.kind", "confidence")
    )
