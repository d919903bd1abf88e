"""Format preference pairs for training: a shared prompt and two masked completions.

A pair holds two conversations with a common beginning. The turns that both have in common are
rendered once as the prompt. What follows is rendered for each as a completion, in segments that say
whether the loss covers them: the model learns what the assistant says, not headers or other roles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """Gather turns (conv_id, turn, role, text) into one row a conversation: ``conv_id``, ``turns``.

    Turns are ordered by number, then role and text; exact repeats of a turn count once.
    """
    turn = F.struct("turn", "role", "text")
    turns = F.transform(F.array_sort(F.collect_set(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return conversations.groupBy("conv_id").agg(turns.alias("turns"))


def _plain(text: Column) -> Column:
    """Text in which nothing reads as a control token; NULL is empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), _plain(F.coalesce(role, F.lit("user"))), F.lit("\n"))


def _segments(turns: Column) -> Column:
    """Two segments a turn: its header, never trained on, and its text with the end token."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t["role"]).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(_plain(t["text"]), F.lit(END + "\n")).alias("text"),
                 F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained")),
    )))


def _text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def format_pairs(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected", into: str = "formatted") -> DataFrame:
    """Add the struct ``into`` to ``pairs``, whose columns ``chosen`` and ``rejected`` are arrays of turns
    (role, text): ``common_turns``, ``prompt``, and for either side the completion and its segments.

    Turns are equal if role and text are, NULL equal to NULL. A NULL or empty conversation has no
    turns. If one side is the beginning of the other, its completion is empty; for equal
    conversations both are. A turn without role is the user's.
    """
    a, b = (F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS)) for c in (chosen, rejected))
    shorter = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, 1, shorter), F.slice(b, 1, shorter), lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, False).cast("int")
    common = F.when(differs > 0, differs - 1).otherwise(shorter)
    columns, out = ("_common", "_prompt", "_chosen", "_rejected"), pairs.withColumn("_common", common)
    n = F.col("_common")
    out = out.withColumns({
        "_prompt": _text(_segments(F.slice(a, F.lit(1), n))),
        "_chosen": _segments(F.slice(a, n + 1, F.size(a))),
        "_rejected": _segments(F.slice(b, n + 1, F.size(b))),
    })
    return out.withColumn(into, F.struct(
        n.alias("common_turns"), F.col("_prompt").alias("prompt"),
        _text(F.col("_chosen")).alias("chosen"), F.col("_chosen").alias("chosen_segments"),
        _text(F.col("_rejected")).alias("rejected"), F.col("_rejected").alias("rejected_segments"),
    )).drop(*columns)
