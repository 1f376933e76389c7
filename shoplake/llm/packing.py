"""Best-fit bin packing of pieces into training sequences, in bulk-synchronous supersteps.

Each superstep globally sorts the pending pieces and the gaps (remaining capacity) of open sequences by descending
size. Matching emulates a stack over that order: each gap is pushed, and each piece pops the top, which is the
smallest free gap it fits. Pieces competing for a gap are assigned in sort order. The stack is never materialized.
Its depth at each row is derived from the counts per size, and a piece's gap is the preceding row at the same depth.
Gap sizes are then updated, and unmatched pieces carry over to the next superstep.

Only counts per size and range partition are collected to the driver. A depth has at most two rows per size, and a
sequence at most one piece per token, so group sizes are bounded. Packing is global and independent of partitioning.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

GAP, WAITING, PLACED = range(3)

# Pieces that fit in a sequence fewer than this many times open new sequences one size class at a time, as in
# sequential best fit. Smaller pieces share a single size class, which saves supersteps with negligible waste.
SMALL_PIECES_PER_SEQUENCE = 6

# `monotonically_increasing_id` stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def pack_best_fit(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by `length` into sequences of `capacity` using best fit, adding `sequence_id` and `offset`.

    Pieces are contiguous from offset 0. Ties are broken by the other columns, which must be sortable and should be
    narrow. Duplicate rows are placed individually. Rows whose length is null, below 1 or above `capacity` get
    nulls. Existing `sequence_id` and `offset` columns are replaced.
    """
    pieces_df = stored(pieces_df.drop("sequence_id", "offset"), "pieces")
    is_packable = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    state_df = pieces_df.filter(is_packable).select(
        F.lit(WAITING).alias("kind"),
        F.col("length").cast("int").alias("size"),
        F.lit(None).cast("bigint").alias("sequence_id"),
        F.struct("*").alias("piece"),
    )
    placed_dfs, n_sequences = [], 0
    while True:
        sorted_df = stored(_with_sort_position(state_df), "packing-line")
        placed_dfs.append(sorted_df.filter(F.col("kind") == PLACED))
        runs = _collect_runs(sorted_df)
        if not (runs["kind"] == WAITING).any():
            break
        new_sequence_ids = range(
            n_sequences, n_sequences + _min_additional_sequences(runs, capacity)
        )
        state_df = _match_pieces_to_gaps(
            _with_stack_depth(sorted_df, runs, new_sequence_ids, capacity)
        )
        n_sequences = new_sequence_ids.stop

    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "piece")
    offset = (
        F.sum("size").over(sequence_window.rowsBetween(Window.unboundedPreceding, 0))
        - F.col("size")
    ).alias("offset")
    packed_df = reduce(DataFrame.union, placed_dfs).select(
        "piece", "sequence_id", offset
    )
    return packed_df.select("piece.*", "sequence_id", "offset").unionByName(
        pieces_df.filter(~is_packable), True
    )


def _with_sort_position(df: DataFrame) -> DataFrame:
    """Add a global sort `position`: descending size, gaps before pieces of equal size, and placed pieces last."""
    sort_keys = [
        F.col("kind") == PLACED,
        F.desc("size"),
        "kind",
        "sequence_id",
        "piece",
    ]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.withColumn("position", F.monotonically_increasing_id())


def _collect_runs(sorted_df: DataFrame) -> np.ndarray:
    """Collect each partition's runs of equal kind and size, in sort order: at most two per size plus one per partition."""
    runs_df = (
        sorted_df.filter(F.col("kind") != PLACED)
        .groupBy(F.shiftright("position", _ROW_BITS).alias("range"), "kind", "size")
        .agg(F.min("position").alias("first"), F.count("*").alias("rows"))
    )
    runs = np.array(
        [*map(tuple, runs_df.collect())], [(name, "i8") for name in runs_df.columns]
    )
    return np.sort(runs, order="first")


def _min_additional_sequences(runs: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the new sequences needed for the longest pending pieces, by total length or count."""
    gap_counts, piece_counts = np.zeros((2, capacity + 1), np.int64)
    for counts, kind in ((gap_counts, GAP), (piece_counts, WAITING)):
        np.add.at(
            counts,
            runs["size"][runs["kind"] == kind],
            runs["rows"][runs["kind"] == kind],
        )
    gap_suffix_sums, piece_suffix_sums, excess_suffix_sums = (
        np.cumsum(counts[::-1])[::-1]
        for counts in (
            gap_counts,
            piece_counts,
            (piece_counts - gap_counts) * np.arange(capacity + 1),
        )
    )
    sizes = np.flatnonzero(piece_counts)
    size_classes = np.minimum(capacity // sizes, SMALL_PIECES_PER_SEQUENCE)
    lower_bound = 0
    for size in sizes[size_classes == size_classes[-1]]:
        n_unmatched = piece_suffix_sums[size] - gap_suffix_sums[size::size].sum()
        lower_bound = max(
            lower_bound,
            -(-excess_suffix_sums[size] // capacity),
            -(-n_unmatched // (capacity // size)),
        )
    return int(lower_bound)


def _with_stack_depth(
    sorted_df: DataFrame, runs: np.ndarray, new_sequence_ids: range, capacity: int
) -> DataFrame:
    """Return pending pieces and gaps with their stack `depth`, with the new empty sequences at the bottom.

    A gap that fits several of the longest pieces is exploded into that many slots. Gaps that fit no piece are dropped.
    """
    spark = sorted_df.sparkSession
    pending_sizes = runs["size"][runs["kind"] == WAITING]
    max_piece_size, runs = (
        int(pending_sizes.max()),
        runs[runs["size"] >= pending_sizes.min()],
    )
    depth_deltas = np.where(
        runs["kind"] == GAP, np.maximum(runs["size"] // max_piece_size, 1), -1
    )
    slots_per_sequence = capacity // max_piece_size
    base_depths = (
        len(new_sequence_ids) * slots_per_sequence
        + np.cumsum(depth_deltas * runs["rows"])
        - depth_deltas * runs["rows"]
    )
    run_lookup = pa.table(
        {
            "step": depth_deltas,
            "base": base_depths,
            **{name: runs[name] for name in runs.dtype.names},
        }
    )

    new_sequences_df = spark.range(
        new_sequence_ids.start, new_sequence_ids.stop
    ).select(
        F.col("id").alias("sequence_id"),
        (F.col("id") - new_sequence_ids.stop).alias("position"),
        *[
            F.lit(value).alias(name)
            for name, value in (
                ("kind", GAP),
                ("size", capacity),
                ("step", slots_per_sequence),
            )
        ],
        ((F.col("id") - new_sequence_ids.start) * slots_per_sequence).alias("below"),
    )
    return (
        sorted_df.withColumn("range", F.shiftright("position", _ROW_BITS))
        .join(F.broadcast(spark.createDataFrame(run_lookup)), ["range", "kind", "size"])
        .withColumn(
            "below",
            F.col("base") + (F.col("position") - F.col("first")) * F.col("step"),
        )
        .unionByName(new_sequences_df, allowMissingColumns=True)
        .withColumn(
            "slot",
            F.explode(
                F.sequence(
                    F.least("step", F.lit(0)), F.greatest(F.col("step") - 1, F.lit(-1))
                )
            ),
        )
        .select(
            *sorted_df.columns, "slot", (F.col("below") + F.col("slot")).alias("depth")
        )
    )


def _match_pieces_to_gaps(stack_df: DataFrame) -> DataFrame:
    """Assign pieces to the preceding gap at the same depth and shrink the gaps, returning the next superstep's rows."""
    is_gap = F.col("kind") == GAP
    prev_sequence_id = F.lag("sequence_id").over(
        Window.partitionBy("depth").orderBy("position")
    )
    # Each unmatched piece gets its own window partition.
    sequence_window = Window.partitionBy(
        F.coalesce("sequence_id", -1 - F.col("position"))
    )
    used_capacity = F.sum(F.when(is_gap, 0).otherwise(F.col("size"))).over(
        sequence_window
    )
    return (
        stack_df.withColumn("sequence_id", F.coalesce("sequence_id", prev_sequence_id))
        .withColumn(
            "size",
            F.when(is_gap, F.col("size") - used_capacity)
            .otherwise(F.col("size"))
            .cast("int"),
        )
        .filter((F.col("slot") <= 0) & (F.col("size") > 0))
        .withColumn(
            "kind",
            F.when(~is_gap & F.col("sequence_id").isNotNull(), PLACED).otherwise(
                F.col("kind")
            ),
        )
        .select("kind", "size", "sequence_id", "piece")
    )


def assemble_sequences(pieces_df: DataFrame, placements_df: DataFrame) -> DataFrame:
    """Concatenate pieces into (sequence_id, token_ids, piece_lengths) rows using the placements from `pack_best_fit`.

    `piece_lengths` gives the attention boundaries for training. The join key is document ID, piece number, length and checksum.
    """
    join_key = F.struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    tokens_df = pieces_df.select(join_key, "token_ids").dropDuplicates(["key"])
    by_sequence = (
        placements_df.select(join_key, "sequence_id", "offset")
        .dropna()
        .join(tokens_df, "key")
        .groupBy("sequence_id")
    )
    parts_df = by_sequence.agg(
        F.sort_array(F.collect_list(F.struct("offset", "token_ids")))[
            "token_ids"
        ].alias("parts")
    )
    return parts_df.select(
        "sequence_id",
        F.flatten("parts").alias("token_ids"),
        F.transform("parts", F.array_size).alias("piece_lengths"),
    )
