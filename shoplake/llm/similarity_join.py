"""Exact Jaccard similarity self-join on word shingles, returning clusters of near-duplicate documents.

1. Prune documents with too many unshared segments to have a match (see `segments`).
2. Deduplicate the remaining documents by shingle set, using the smallest id as the representative.
3. Probe the segment index for each set. A set that would read more postings than it has shingles is marked
   `crowded`, and pairs of crowded sets are found through the finer one-deletion neighbourhood index instead.
4. Group sets that probe the same posting lists into blocks of bounded weight. Two blocks that share a posting list
   form a candidate block pair, whose set pairs are verified against the texts with one matrix product.
5. Emit one row per set rather than per matching pair: its link count and its local component root.

A large cluster is therefore spread over as many tasks as it needs, without missing links or materializing an edge list.
Counting its links requires verifying all its block pairs. When only clusters are needed, a first pass over a few pairs
per block finds partial components, and block pairs within a component are skipped, so the work is roughly linear.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.columnar import Columns, with_computed_columns
from shoplake.llm.segments import (
    SegmentScheme,
    allocate_probes,
    build_index_entries,
    find_isolated_documents,
    find_shared_entries,
)
from shoplake.llm.shingles import (
    build_exact_shingles,
    build_hashed_shingles,
    compute_intersection_sizes,
)
from shoplake.llm.tables import (
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    text_or_empty,
)
from shoplake.operators.graphs import connected_components
from shoplake.operators.joins import skew_lookup_join

# Fixed weight added to each set's shingle count, so block weight bounds both the number of sets and the text size.
SET_WEIGHT = 256


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_weight: int = 1 << 18,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by their full `text` and return (doc_id, n_shingles, component_id, n_links) for each.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.
    `component_id` is the smallest id in the connected component, and `n_links` counts directly linked documents,
    including exact duplicates. Null texts and texts without words have no links. Rows with a null id are dropped,
    duplicate ids are resolved by keeping the greatest text, and other columns are ignored.
    If `count_links` is false, the clusters are the same and `n_links` is omitted.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    scheme = SegmentScheme(width, Fraction(threshold).limit_denominator(10**6))
    normalized = docs.select(F.col("doc_id").cast("bigint"), text_or_empty()).toDF(
        "doc_id", "text"
    )
    texts = deduplicate_by_id(
        normalized.filter(F.col("doc_id").isNotNull()), "doc_id", "text"
    )

    isolated = stored(find_isolated_documents(texts, scheme), "isolated")
    candidate_ids = stored(
        texts.select("doc_id").join(isolated, "doc_id", "left_anti"), "other-ids"
    )
    candidates = stored(
        _with_fingerprints(_with_text(candidate_ids, texts), width), "others"
    )
    sets = stored(_deduplicate_sets(candidates), "sets")
    entries = stored(
        build_index_entries(_with_text(sets.select("doc_id"), candidates), scheme),
        "segments",
    )
    probes = stored(
        allocate_probes(find_shared_entries(entries), per_segment=1), "probes"
    )

    blocks = _assign_blocks(_with_blocking_keys(sets, probes), block_weight)
    verified = []
    if not count_links and not blocks.filter("parts > 1").isEmpty():
        verified.append(
            _verify_block_pairs(
                _build_spanning_block_pairs(blocks), blocks, candidates, scheme
            )
        )
        blocks = _assign_blocks(
            _reassign_resolved_sets(blocks, _merge_components(verified[0])),
            block_weight,
        )
    block_pairs = _find_candidate_block_pairs(
        _build_block_postings(probes, blocks, candidates, scheme)
    )
    verified.append(_verify_block_pairs(block_pairs, blocks, candidates, scheme))

    per_set = sets.join(
        _merge_components(reduce(DataFrame.union, verified)), "doc_id", "left"
    ).select(
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
    all_docs = candidates.join(per_set, "fingerprint", "left").unionByName(
        isolated, allowMissingColumns=True
    )
    return all_docs.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


def remove_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `cluster_near_duplicates`, with all its columns.

    Rows with a null id belong to no cluster and are kept.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = cluster_near_duplicates(
        docs, width, threshold, count_links=False
    ).filter("doc_id != component_id")
    duplicates = broadcast_if_small(stored(duplicates.select("doc_id"), "duplicates"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _with_text(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `text` onto `df` for the steps that need it, so intermediate tables can hold only ids and numbers."""
    return texts.select("doc_id", "text").join(broadcast_if_small(df), "doc_id")


def _with_fingerprints(texts: DataFrame, width: int) -> DataFrame:
    def compute_fingerprints(batch: pa.Array) -> Columns:
        sets = build_hashed_shingles(batch, width)
        return {"size": sets.sizes, "fingerprint": sets.fingerprints()}

    return with_computed_columns(
        texts, F.col("text"), "size bigint, fingerprint binary", compute_fingerprints
    )


def _deduplicate_sets(docs: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its smallest id and its document count in `copies`."""
    aggregations = [F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")]
    return docs.filter("size > 0").groupBy("fingerprint", "size").agg(*aggregations)


def _with_blocking_keys(sets: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the sets that may have a match, with a blocking key (`home`) that similar sets are likely to share.

    Each set's parent is the smallest id in the posting lists it probes, and its blocking key is its grandparent.
    """
    per_set = probes.groupBy("doc_id").agg(
        F.min("first").alias("first"), F.sum("cost").alias("cost")
    )
    pointers = stored(per_set, "pointers")
    parents = pointers.selectExpr("doc_id AS first", "first AS home")
    keyed = (
        pointers.join(parents, "first", "left")
        .withColumn("home", F.least("home", "first"))
        .join(sets, "doc_id")
    )
    return keyed.selectExpr(
        "doc_id", "size", "copies", "cost > size AS crowded", "home", "false AS settled"
    )


def _reassign_resolved_sets(blocks: DataFrame, components: DataFrame) -> DataFrame:
    """Re-key sets in a known partial component by its id and mark them `settled`. Other sets keep their key."""
    updates = {
        "home": F.coalesce("component_id", "home"),
        "settled": F.isnotnull("component_id"),
    }
    return (
        blocks.join(components, "doc_id", "left")
        .withColumns(updates)
        .drop("component_id", "links", "parts")
    )


def _block_id(part: Column) -> Column:
    return F.xxhash64("home", "settled", part)


def _assign_blocks(sets: DataFrame, block_weight: int) -> DataFrame:
    """Assign each set a `block` and materialize the result. Oversized keys are hash-partitioned into `parts` blocks."""
    weight = F.sum(F.col("size") + SET_WEIGHT)
    parts = sets.groupBy("home", "settled").agg(
        F.ceil(weight / block_weight).alias("parts")
    )
    salted = skew_lookup_join(sets, parts, ["home", "settled"]).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), "parts")
    )
    return stored(salted.withColumn("block", _block_id(F.col("part"))), "blocks")


def _to_block_pairs(df: DataFrame, other_block: Column) -> DataFrame:
    return (
        df.select(F.least("block", other_block), F.greatest("block", other_block))
        .toDF("low", "high")
        .distinct()
    )


def _build_spanning_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return block pairs that connect the blocks of each split blocking key as a binary tree.

    A large cluster spans a few keys, so each tree's root is also paired with the block of the set whose id is the key.
    """
    split = blocks.filter("parts > 1")
    anchors = blocks.selectExpr("doc_id AS home", "block AS namesake")
    root_pairs = _to_block_pairs(
        split.filter("part = 0").join(anchors, "home"), F.col("namesake")
    )
    return (
        _to_block_pairs(split, _block_id(F.expr("part div 2")))
        .union(root_pairs)
        .distinct()
    )


def _build_block_postings(
    probes: DataFrame, blocks: DataFrame, texts: DataFrame, scheme: SegmentScheme
) -> DataFrame:
    """For each posting list and block, flag whether any set probes the list (`asks`) or is indexed in it (`answers`)."""
    # Single probes follow a global posting list order, so matching sets both probe their cheapest shared segment.
    coarse_flags = {
        "fine": F.lit(False),
        "asks": ~F.col("crowded"),
        "answers": F.lit(True),
    }
    entries = probes.join(blocks, "doc_id").withColumns(coarse_flags)
    if not (high_cost_ids := blocks.filter("crowded").select("doc_id")).isEmpty():
        neighbourhoods = build_index_entries(
            _with_text(high_cost_ids, texts), scheme, with_deletions=True
        )
        postings = stored(
            find_shared_entries(stored(neighbourhoods, "neighbourhoods")), "postings"
        )
        fine_probes = allocate_probes(postings, per_segment=2).selectExpr(
            "doc_id", "signature", "cut", "true AS asks"
        )
        fine = fine_probes.union(
            postings.selectExpr("doc_id", "signature", "cut", "false")
        ).join(blocks, "doc_id")
        entries = entries.unionByName(
            fine.withColumns({"fine": F.lit(True), "answers": ~F.col("asks")}), True
        )
    role_flags = [
        F.bool_or("asks").alias("asks"),
        F.bool_or("answers").alias("answers"),
    ]
    list_key = F.struct("fine", "signature", "cut").alias("list")
    blocking_key = F.struct("home", "settled").alias("place")
    return stored(
        entries.groupBy(list_key, blocking_key, "block").agg(*role_flags), "contacts"
    )


def _find_candidate_block_pairs(block_postings: DataFrame) -> DataFrame:
    """Pair blocks that share a posting list. Keys are joined first to avoid generating pairs within a `settled` key.

    Matching `crowded` sets always find each other, so pairs found only in the fine index must match in both directions.
    """
    indexed = block_postings.filter("answers").selectExpr(
        "list", "place AS other_place", "block AS other"
    )
    return (
        skew_lookup_join(
            block_postings.filter("asks"), indexed.drop("other").distinct(), ["list"]
        )
        .filter("NOT (place.settled AND place = other_place)")
        .join(indexed, ["list", "other_place"])
        .groupBy(
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        .agg(
            F.expr(
                "bool_or(NOT list.fine) OR (bool_or(block <= other) AND bool_or(block >= other))"
            ).alias("meet")
        )
        .filter("meet")
        .drop("meet")
    )


def _verify_block_pairs(
    pairs: DataFrame, blocks: DataFrame, texts: DataFrame, scheme: SegmentScheme
) -> DataFrame:
    """Return (doc_id, root, links) per linked set and block pair. Each pair of sets is in at most one block pair."""

    def verify_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("block").combine_chunks()
        ids, copies, blocks = (
            table[name].to_numpy() for name in ("doc_id", "copies", "block")
        )
        left = slice(0, np.count_nonzero(blocks == blocks[0]))
        right = slice(np.argmax(blocks == blocks[-1]), None)
        sets = build_exact_shingles(table["text"].chunk(0), scheme.width)
        overlap = compute_intersection_sizes(sets, left, right)
        total_size = sets.sizes[left, None] + sets.sizes[right]
        adjacency = (total_size - 2 * overlap <= scheme.max_difference(total_size)) & (
            ids[left, None] != ids[right]
        )

        link_counts = np.zeros(len(ids), np.int64)
        link_counts[left], link_counts[right] = (
            adjacency @ copies[right],
            copies[left] @ adjacency,
        )
        roots = _find_component_roots(ids, adjacency, left, right)
        return pa.table({"doc_id": ids, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    pair_blocks = pairs.select(
        "low",
        "high",
        F.explode(F.array_distinct(F.array("low", "high"))).alias("block"),
    )
    pair_blocks = stored(pair_blocks, "tiles")
    members = blocks.select("doc_id", "block", "copies").join(
        pair_blocks, "block", "left_semi"
    )
    grouped = pair_blocks.join(_with_text(members, texts), "block").groupBy(
        "low", "high"
    )
    return stored(
        grouped.applyInArrow(verify_pair, "doc_id bigint, root bigint, links bigint"),
        "verified",
    )


def _find_component_roots(
    ids: np.ndarray, adjacency: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Find the smallest id in each set's component by breadth-first search over a block pair's adjacency matrix."""
    roots = ids.copy()
    unvisited = np.zeros(len(ids), bool)
    unvisited[left], unvisited[right] = adjacency.any(axis=1), adjacency.any(axis=0)
    for start in np.argsort(ids):
        frontier = unvisited & (ids == ids[start])
        while frontier.any():
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier[left], frontier[right] = adjacency[:, frontier[right]].any(
                axis=1
            ), adjacency[frontier[left]].any(axis=0)
            frontier &= unvisited
    return roots


def _merge_components(verified: DataFrame) -> DataFrame:
    """Return (doc_id, component_id, links) across all block pairs, merging local components that share a set."""
    sets = stored(
        verified.groupBy("doc_id").agg(
            F.sum("links").alias("links"), F.min("root").alias("node")
        ),
        "linked",
    )
    edges = (
        verified.select("doc_id", "root")
        .join(sets, "doc_id")
        .selectExpr("root AS source", "node AS target")
    )
    merged = stored(connected_components(edges), "tied-roots")
    labels = skew_lookup_join(
        merged,
        merged.groupBy("component").agg(F.min("node").alias("smallest")),
        ["component"],
    )
    return sets.join(labels, "node", "left").selectExpr(
        "doc_id", "coalesce(smallest, node) AS component_id", "links"
    )
