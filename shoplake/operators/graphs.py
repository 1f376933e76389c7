"""Iterative graph algorithms on a DataFrame of directed edges (source, target).

Each iteration is a join and a group-by with partial aggregation, so adjacency lists are never collected.
Checkpointing to shared storage truncates lineage and limits recomputation after executor loss to a few iterations.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import skew_lookup_join
from shoplake.workspace import materialize, make_rolling_materializer

CHECKPOINT_INTERVAL = 5

# Maximum number of tables to union in one plan before compacting them into a single table.
_MAX_UNION = 16

_DANGLING_POOL_ID = -1


def _propagate(values: DataFrame, terms: DataFrame, num_steps: int) -> DataFrame:
    """Iterate a linear map on (id, value) rows. Numeric IDs avoid shuffling node names.

    In each step, every term (id, from_id, factor, constant) adds `factor * value of from_id + constant` to the
    new value of `id`. Each ID needs at least one term.
    """
    terms = materialize(terms.toDF("id", "from_id", "factor", "constant"), "terms")
    new_value = F.sum(F.col("factor") * F.col("value") + F.col("constant")).alias(
        "value"
    )
    checkpoint = make_rolling_materializer(values.sparkSession)
    for step in range(1, num_steps + 1):
        values = (
            skew_lookup_join(terms, values.toDF("from_id", "value"), ["from_id"])
            .groupBy("id")
            .agg(new_value)
        )
        if step % CHECKPOINT_INTERVAL == 0:
            values = checkpoint(values, "values")
    return values.toDF("id", "value")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct edges with a `weight` column and return (node, score).

    Dangling nodes (no outgoing edges) distribute their score uniformly. A virtual pool node tracks their
    total by receiving a copy of their incoming contributions, which avoids a global aggregation per iteration.
    """
    edges = materialize(edges, "edges")
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0L) AS (node, weight)"
    )
    degrees = endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    nodes = materialize(
        degrees.withColumn("id", F.monotonically_increasing_id()), "nodes"
    )
    uniform_share = 1 / (nodes.count() or 1)

    pool_id = F.lit(_DANGLING_POOL_ID).cast("bigint")
    receivers = nodes.select(
        F.col("node").alias("target"),
        F.explode(
            F.when(F.col("out_weight") == 0, F.array("id", pool_id)).otherwise(
                F.array("id")
            )
        ).alias("receiver"),
    )
    indexed_edges = skew_lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    ).join(receivers, "target")
    edge_terms = indexed_edges.select(
        "receiver", "id", damping * F.col("weight") / F.col("out_weight"), F.lit(0.0)
    )

    # The pool always gets a row in `shares`, even when there are no dangling nodes.
    node_counts = nodes.selectExpr(
        f"stack(2, id, 1, {_DANGLING_POOL_ID}L, int(out_weight = 0)) AS (id, nodes)"
    )
    shares = node_counts.groupBy("id").agg(
        (F.sum("nodes") * uniform_share).alias("share")
    )
    teleport_terms = shares.select(
        "id", pool_id, damping * F.col("share"), (1 - damping) * F.col("share")
    )

    scores = _propagate(shares, edge_terms.union(teleport_terms), iterations)
    return nodes.join(scores, "id").select("node", F.col("value").alias("score"))


def hitting_probability(edges: DataFrame, max_steps: int) -> DataFrame:
    """Compute the probability that a random walk from each node reaches the goal within `max_steps`.

    Returns (node, weight, probability). Of the `weight` walks along an edge, `hits` reach the goal immediately.
    Walks that terminate have a null target.
    """
    edges = materialize(edges, "edges")
    totals = edges.groupBy("source").agg(
        F.sum("weight").alias("total"), F.sum("hits").alias("hits")
    )
    nodes = materialize(
        totals.withColumn("id", F.monotonically_increasing_id()), "nodes"
    )
    targets = nodes.select(
        F.col("source").alias("target"), F.col("id").alias("target_id")
    )
    indexed_edges = edges.drop("hits").join(targets, "target").join(nodes, "source")

    one_step_probability = F.col("hits") / F.col("total")
    transition_terms = indexed_edges.select(
        "id", "target_id", F.col("weight") / F.col("total"), F.lit(0.0)
    )
    terms = transition_terms.union(
        nodes.select("id", "id", F.lit(0.0), one_step_probability)
    )
    probabilities = _propagate(
        nodes.select("id", one_step_probability), terms, max_steps - 1
    )
    result = nodes.join(probabilities, "id").select(
        "source", "total", F.least("value", F.lit(1.0))
    )
    return result.toDF("node", "weight", "probability")


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run a breadth-first search from the `node` column of `start_nodes`, with no depth limit.

    Returns (node, depth, previous) for reachable nodes; `previous` is the smallest predecessor on a shortest path.
    """
    edges = materialize(edges, "edges")
    initial_frontier = start_nodes.select(
        "node",
        F.lit(0).alias("depth"),
        F.when(F.lit(False), F.col("node")).alias("previous"),
    )
    frontier = materialize(initial_frontier, "level")
    levels = []
    checkpoint = make_rolling_materializer(edges.sparkSession)
    while True:
        levels.append(frontier)
        visited = reduce(DataFrame.union, levels)
        if frontier.isEmpty():
            return visited
        if len(levels) > _MAX_UNION:
            visited = checkpoint(visited, "levels")
            levels = [visited]
        neighbours = (
            edges.join(frontier, F.col("source") == F.col("node"))
            .groupBy("target")
            .agg(F.min("depth") + 1, F.min("source"))
            .toDF("node", "depth", "previous")
        )
        frontier = materialize(neighbours.join(visited, "node", "left_anti"), "level")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node with an edge to another node. The component ID is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest
    hash among itself and its neighbours. The graph shrinks by a constant fraction per iteration, so even a long
    chain converges in a logarithmic number of iterations.
    """
    mappings = []
    for iteration in count():
        undirected = edges.select(
            F.least("source", "target"), F.greatest("source", "target")
        ).toDF("source", "target")
        edges = materialize(undirected.filter("source < target").distinct(), "edges")
        if edges.isEmpty():
            break
        hashed_endpoints = [
            F.struct(
                F.xxhash64(F.lit(iteration), endpoint), F.col(endpoint).alias("node")
            )
            for endpoint in edges.columns
        ]
        candidates = edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            F.least(*hashed_endpoints).alias("choice"),
        )
        mapping = materialize(
            candidates.groupBy("node").agg(F.min("choice")["node"].alias("component")),
            "merges",
        )
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            edges = (
                skew_lookup_join(edges, mapping.toDF(endpoint, "component"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )

    components = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = skew_lookup_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
