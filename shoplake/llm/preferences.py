"""Formats pairs of chosen and rejected conversations for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form a completion,
with a loss mask that restricts training to the assistant's tokens.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.byte_pairs import ID_TYPE, BytePairCodec
from shoplake.llm.columnar import Columns, broadcast_with_code, with_computed_columns

SIDES = ("chosen", "rejected")

_TURNS_TYPE = "array<struct<role: string, text: string>>"
_TOKEN_SCHEMA = """
    prompt_ids array<int>,
    chosen_ids array<int>, chosen_mask array<boolean>, rejected_ids array<int>, rejected_mask array<boolean>
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as: start marker, role, newline, text, end marker, newline."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def rendered(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        start = F.lit(self.turn_start)
        newline = F.lit("\n")
        end = F.lit(self.turn_end + "\n")
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(start, turn.role, newline, turn.text, end)
            ),
            "",
        )


def pair_conversations(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Combine two tables of (conv_id, turn, role, text) into (conv_id, chosen, rejected) in a single shuffle.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. Rows are deduplicated, with partial
    aggregation before the shuffle. Rows with a null conv_id are dropped. A conversation missing from one side has
    no turns on that side.
    """
    turn = F.struct("turn", F.struct("role", "text").alias("said")).alias("turn")
    left, right = (df.select("conv_id", turn) for df in (chosen, rejected))
    combined = left.toDF("conv_id", "chosen").unionByName(
        right.toDF("conv_id", "rejected"), allowMissingColumns=True
    )
    side_cols = [
        F.sort_array(F.collect_set(side))["said"].alias(side) for side in SIDES
    ]
    return (
        combined.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(*side_cols)
    )


def format_preference_pairs(
    pairs: DataFrame, codec: BytePairCodec, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per (conv_id, chosen, rejected) row, where each side is an array of (role, text).

    `prompt` is the rendered longest common prefix (`n_prompt_turns` turns), and `chosen` and `rejected` are the
    remaining turns, so prompt plus completion is the full conversation. Each has an `_ids` column, and completions
    also have a `_mask` that is true for the assistant's text and end marker. The markers use the two ids after the
    vocabulary; a literal marker in a text is encoded as plain text, so it cannot inject a turn. Nothing is truncated.

    `status` is `identical` if the sides are equal, `no_reply` if a completion has no assistant turn, otherwise `ok`.
    A null side has no turns, a null text is empty, and a null role is `unknown`. Other columns are ignored.
    """

    def normalize_turn(turn: Column) -> Column:
        role = F.coalesce(turn.role, F.lit(template.missing_role))
        text = F.coalesce(turn.text, F.lit(""))
        return F.struct(
            F.make_valid_utf8(role).alias("role"), F.make_valid_utf8(text).alias("text")
        )

    side_cols = [
        F.coalesce(
            F.transform(side, normalize_turn), F.array().cast(_TURNS_TYPE)
        ).alias(side)
        for side in SIDES
    ]
    turn_matches = F.array_append(
        F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    prefix_len = F.col("n_prompt_turns")
    parts = {side: F.slice(side, prefix_len + 1, F.size(side)) for side in SIDES} | {
        "prompt": F.slice("chosen", 1, prefix_len)
    }
    split_pairs = (
        pairs.select("conv_id", *side_cols)
        .withColumn(
            "n_prompt_turns", (F.array_position(turn_matches, False) - 1).cast("int")
        )
        .withColumns(parts)
    )
    chosen_has_reply, rejected_has_reply = (
        F.array_contains(f"{side}.role", template.trained_role) for side in SIDES
    )
    status = (
        F.when(F.size("chosen") + F.size("rejected") == 0, "identical")
        .when(chosen_has_reply & rejected_has_reply, "ok")
        .otherwise("no_reply")
    )
    return _with_tokens(split_pairs, codec, template).select(
        *("conv_id", status.alias("status"), "n_prompt_turns"),
        *(template.rendered(F.col(part)).alias(part) for part in ("prompt", *SIDES)),
        *("prompt_ids", "chosen_ids", "chosen_mask", "rejected_ids", "rejected_mask"),
    )


def _with_tokens(
    split_pairs: DataFrame, codec: BytePairCodec, template: ChatTemplate
) -> DataFrame:
    broadcast_codec = broadcast_with_code(split_pairs.sparkSession, codec)
    start_token, end_token = np.array([[codec.size], [codec.size + 1]], ID_TYPE)
    trained_role = template.trained_role

    def tokenize_turns(turns: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        encode, parts, part_mask = (
            broadcast_codec.value.encode,
            [np.zeros(0, ID_TYPE)],
            [False],
        )
        for turn in turns:
            is_reply = turn["role"] == trained_role
            parts += [
                start_token,
                encode(turn["role"] + "\n"),
                encode(turn["text"]),
                end_token,
                encode("\n"),
            ]
            part_mask += [False, False, is_reply, is_reply, False]
        return np.concatenate(parts), np.repeat(
            part_mask, [len(part) for part in parts]
        )

    def tokenize_batch(batch: pa.StructArray) -> Columns:
        columns = {}
        for part in ("prompt", *SIDES):
            results = [tokenize_turns(turns) for turns in batch.field(part).to_pylist()]
            columns[f"{part}_ids"], columns[f"{part}_mask"] = [
                ids for ids, _ in results
            ], [mask for _, mask in results]
        return columns

    return with_computed_columns(
        split_pairs, F.struct("prompt", *SIDES), _TOKEN_SCHEMA, tokenize_batch
    )
