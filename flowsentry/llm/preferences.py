"""Formatting of preferred and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _conversations(table: DataFrame, side: str) -> DataFrame:
    """pair_id and the turns in order, as the column `side`."""
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    turns = F.transform(ordered, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                    F.coalesce(t["text"], F.lit("")).alias("text")))
    # Any number of turns may lack a pair_id; a number of their own keeps them from meeting in one group.
    alone = F.when(F.col("pair_id").isNull(), F.monotonically_increasing_id())
    rows = table.select("pair_id", "turn", "role", "text", alone.alias("alone"))
    return rows.groupBy("pair_id", "alone").agg(turns.alias(side)).drop("alone")


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _segments(turns: Column) -> Column:
    """Each turn as two pieces of text: its header, never trained on, and its body with the end mark."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")))))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render pairs of conversations as one shared prompt and two completions.

    Both tables have one row per turn: pair_id, turn (its order), role and text. The turns that both
    conversations begin with, equal in role and text, are rendered once as the prompt. What follows
    is a completion for each side: an array of (text, trained) pieces, whose texts joined together
    continue the prompt, and of which only the assistant's words count for the loss.

    Returns one row per pair: pair_id, n_shared_turns, prompt, chosen and rejected. Equal conversations
    are all prompt. A side without turns has an empty completion. A turn without a pair_id is a conversation of its own.
    A null role or text is empty; turns with equal numbers follow by role and text, repeated rows too.
    """
    left = _conversations(chosen, "better")
    right = _conversations(rejected, "worse")
    pairs = left.join(right, "pair_id", "full").select("pair_id", *[
        F.coalesce(c, F.array().cast("array<struct<role:string,text:string>>")).alias(c) for c in ("better", "worse")])
    # The shorter side is filled up with nulls, which equal no turn.
    same = F.zip_with("better", "worse", lambda a, b: a.eqNullSafe(b))
    pairs = pairs.withColumn("same", same)
    shared = F.coalesce(F.nullif(F.array_position("same", False), F.lit(0)) - 1, F.size("same"))
    pairs = pairs.withColumn("n_shared_turns", shared.cast("int"))
    prompt = F.transform(F.slice("better", F.lit(1), F.col("n_shared_turns")),
                         lambda t: F.concat(_header(t), t["text"], F.lit(TURN_END)))

    def rest(turns: str) -> Column:
        return F.slice(turns, F.col("n_shared_turns") + 1, F.size(turns))

    return pairs.select("pair_id", "n_shared_turns", F.array_join(prompt, "").alias("prompt"),
                        _segments(rest("better")).alias("chosen"), _segments(rest("worse")).alias("rejected"))
