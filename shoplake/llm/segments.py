"""Partition-based inverted index for a Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Two sets that meet the threshold differ in at most H shingles, where H depends on their sizes. Each size band
hash-partitions the shingle universe into more than H segments. Each segment of a set gets 0, 1 or 2 probes, H + 1 in
total. By the pigeonhole principle, some segment then differs from a matching set's in fewer shingles than it has
probes. The first probe finds identical segments and the second finds segments one deletion away, so there are no
false negatives. Probes are allocated to the shortest posting lists, which avoids boilerplate.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.columnar import (
    Columns,
    group_offsets,
    map_batches,
    group_indices,
    positions_in_group,
)
from shoplake.llm.shingles import ShingleSets, build_hashed_shingles, splitmix64
from shoplake.llm.tables import stored
from shoplake.operators.joins import skew_lookup_join

BAND_GROWTH = Fraction(3, 2)

# The index grows with the fraction of shingles in which matching sets may differ. Each shuffle pass covers this much
# of that fraction, which keeps disk usage at about the size of the texts.
DIFFERENCE_PER_PASS = Fraction(1, 9)

_ENTRY_SCHEMA = """
    doc_id bigint, size int, bands int, band int, probes int, segments int, segment int, cut boolean, signature bigint
"""


@dataclass(frozen=True)
class SegmentScheme:
    """Partitioning scheme for the shingle sets of a join with the given `width` and `threshold`."""

    width: int
    threshold: Fraction

    def band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. Matching sets are in the same or adjacent bands."""
        upper_bounds = [1]
        while upper_bounds[-1] < 2**32:
            upper_bounds.append(
                ceil(upper_bounds[-1] * max(BAND_GROWTH, 1 / self.threshold))
            )
        return np.array(upper_bounds)

    def max_difference(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of two matching sets whose sizes sum to `total_size`."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return total_size * ratio.numerator // ratio.denominator

    def band_groups(self) -> list[slice]:
        """Split the bands into groups that can be indexed sequentially. A lower threshold yields a larger index."""
        n_groups = max(ceil((1 / self.threshold - 1) / DIFFERENCE_PER_PASS), 1)
        return [slice(start, None, n_groups) for start in range(n_groups)]

    def entries(
        self, sets: ShingleSets, with_deletions: bool, bands: slice = slice(None)
    ) -> dict[str, np.ndarray]:
        """Build a batch's index entries for `bands`. Pairs match in the larger set's band, so a set may be in two."""
        upper_bounds = self.band_tops()
        max_match_size = np.minimum(
            sets.sizes * self.threshold.denominator // self.threshold.numerator,
            upper_bounds[-1],
        )
        base_band = np.searchsorted(upper_bounds, sets.sizes)
        band_counts = np.where(
            sets.sizes > 0,
            np.searchsorted(upper_bounds, max_match_size) - base_band + 1,
            0,
        )
        text_idx = group_indices(band_counts)
        band = np.repeat(base_band, band_counts) + positions_in_group(band_counts)
        is_selected = np.isin(band, np.arange(len(upper_bounds))[bands])
        text_idx, band, size = (
            text_idx[is_selected],
            band[is_selected],
            sets.sizes[text_idx[is_selected]],
        )
        n_probes = (
            self.max_difference(
                size + np.minimum(max_match_size[text_idx], upper_bounds[band])
            )
            + 1
        )
        # Use more segments than the minimum so that a set can leave some unprobed.
        n_segments = self.max_difference(2 * upper_bounds[band]) * 9 // 8 + 3

        hash_to_set = group_indices(size)
        hashes = sets.members[
            group_offsets(sets.sizes)[text_idx][hash_to_set] + positions_in_group(size)
        ]
        hash_to_entry = group_offsets(n_segments)[hash_to_set] + (
            (hashes >> 33).view(np.int64) * n_segments[hash_to_set] >> 31
        )
        entry_to_set, segment = group_indices(n_segments), positions_in_group(
            n_segments
        )
        # A signature is a sum of hashes, so deleting a shingle is a subtraction.
        signature = splitmix64(
            (((band[entry_to_set] + 1) << 32) + segment).view(np.uint64)
        )
        np.add.at(signature, hash_to_entry, hashes)
        n_full_segments = len(signature)
        if with_deletions:
            signature = np.append(signature, signature[hash_to_entry] - hashes)
            entry_to_set, segment = np.append(entry_to_set, hash_to_set), np.append(
                segment, segment[hash_to_entry]
            )
        set_columns = dict(
            text=text_idx,
            size=size,
            bands=band_counts[text_idx],
            band=band,
            probes=n_probes,
            segments=n_segments,
        )
        return {
            **{
                name: values.astype(np.int32)[entry_to_set]
                for name, values in set_columns.items()
            },
            "segment": segment,
            "cut": np.arange(len(signature)) >= n_full_segments,
            "signature": signature.view(np.int64),
        }


def build_index_entries(
    texts: DataFrame,
    scheme: SegmentScheme,
    with_deletions: bool = False,
    bands: slice = slice(None),
) -> DataFrame:
    """Return one row per segment of each (doc_id, text). `with_deletions` adds a `cut` row per deleted shingle."""

    def index_batch(batch: pa.RecordBatch) -> Columns:
        entries = scheme.entries(
            build_hashed_shingles(batch["text"], scheme.width), with_deletions, bands
        )
        return {**entries, "doc_id": batch["doc_id"].take(entries["text"])}

    return map_batches(texts.select("doc_id", "text"), _ENTRY_SCHEMA, index_batch)


def find_isolated_documents(texts: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Return (doc_id, size) for documents whose probes can all be allocated to segments unique to them.

    These have no exact or near duplicates. This prunes most of a corpus with one pre-aggregated shuffle of the index.
    That shuffle is the largest in the join, so the metadata of each segment's set is bit-packed into one integer.
    """
    packed = F.expr(
        "shiftleft(bigint(size), 32) + probes * 4L + (bands - 1) * 2 + band % 2"
    )

    def find_isolated(bands: slice) -> DataFrame:
        return (
            build_index_entries(texts, scheme, bands=bands)
            .groupBy("signature")
            .agg(
                F.count("*").alias("holders"),
                F.min("doc_id").alias("doc_id"),
                F.min(packed).alias("packed"),
            )
            .filter("holders = 1")
            .groupBy("doc_id", "packed")
            .count()
            .filter("count >= shiftright(packed & 4294967295, 2)")
        )

    return (
        reduce(
            DataFrame.union,
            [
                stored(find_isolated(bands), "isolated-in-band")
                for bands in scheme.band_groups()
            ],
        )
        .groupBy("doc_id", F.shiftright("packed", 32).alias("size"))
        .agg(
            (F.count("*") > F.max(F.getbit("packed", F.lit(1)))).alias("in_every_band")
        )
        .filter("in_every_band")
        .select("doc_id", "size")
    )


def find_shared_entries(entries: DataFrame) -> DataFrame:
    """Return materialized `entries` that can match another set, with posting list sizes and minimum id (`first`)."""
    posting_stats = entries.groupBy("signature").agg(
        F.count_if(~F.col("cut")).alias("wholes"),
        F.count_if("cut").alias("cuts"),
        F.min("doc_id").alias("first"),
    )
    return skew_lookup_join(
        entries, posting_stats.filter("wholes > 0 AND wholes + cuts > 1"), ["signature"]
    )


def allocate_probes(shared_entries: DataFrame, per_segment: int) -> DataFrame:
    """Return (doc_id, signature, cut, cost, first) for the non-empty posting lists in each set's cheapest allocation.

    A segment's first probe looks up identical segments. Its second looks up segments equal to one of its deletion
    variants, and deletion variants equal to it. Segments with no matches cost nothing and have no row, so the
    allocation is computed by elimination: each set drops its most expensive surplus probes.
    """
    segment_lookup_sql = "IF(cut, 2, 1), false, wholes - int(NOT cut)"
    deletion_lookup_sql = "2, true, IF(cut, NULL, cuts)"
    lookups = shared_entries.selectExpr(
        *("doc_id", "band", "segment", "signature", "first"),
        f"{per_segment} * segments - probes AS spare",
        f"stack(2, {segment_lookup_sql}, {deletion_lookup_sql}) AS (probe, cut, cost)",
    )
    # A second probe requires the first, even at zero cost. Ranking by cumulative cost always drops it before the first.
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("doc_id", "band", "segment").orderBy("probe")
    )
    cost_desc_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("price"), F.desc("probe"), "segment"
    )
    return (
        lookups.filter(f"cost IS NOT NULL AND probe <= {per_segment}")
        .repartition("doc_id")
        .withColumn("price", cumulative_cost)
        .withColumn("rank", F.dense_rank().over(cost_desc_window))
        .filter("rank > spare AND cost > 0")
        .select("doc_id", "signature", "cut", "cost", "first")
    )
