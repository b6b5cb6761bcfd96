"""Format preference pairs for training: one prompt, two completions with masks.

A chosen and a rejected conversation share their first turns.  The longest
common prefix of turns becomes the prompt, rendered once; what follows on
either side becomes a completion.  A completion comes with its segments and a
mask that is 1 for what the assistant says, the only part to train on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def turns(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """(id, turns): the turns of each conversation in order, as an array of (role, text).

    Turns of equal number are ordered by role and text, those without a number
    come last.  A null role is a user's, a null text is empty.  A turn that is
    repeated whole counts once.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = conversations.select(F.col(key).alias("id"), turn.alias("turn")).distinct()
    ordered = F.array_sort(F.collect_list("turn"))
    return rows.groupBy("id").agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _escaped(text: Column) -> Column:
    """Text can't open or close a turn by itself."""
    return F.replace(F.replace(text, F.lit("<|im_start|>"), F.lit("<| im_start |>")), F.lit("<|im_end|>"), F.lit("<| im_end |>"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), _escaped(turn["role"]), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(_escaped(turn["text"]), F.lit(END))


def shared_turns(one: Column, other: Column) -> Column:
    """How many turns two conversations have in common from their start."""
    same = F.zip_with(one, other, lambda a, b: a.eqNullSafe(b))
    first = F.array_position(same, False).cast("int")
    return F.when(first == 0, F.size(same)).otherwise(first - 1)


def completion(rest: Column) -> Column:
    """Segments of (text, mask): each turn's head is masked out, an assistant's words are not."""
    return F.flatten(
        F.transform(
            rest,
            lambda t: F.array(
                F.struct(_head(t).alias("text"), F.lit(0).alias("mask")),
                F.struct(_body(t).alias("text"), (t["role"] == "assistant").cast("int").alias("mask")),
            ),
        )
    )


def format_preferences(pairs: DataFrame) -> DataFrame:
    """(id, chosen, rejected), both arrays of (role, text), as prompt and masked completions.

    Returns id, shared_turns, prompt, chosen and rejected, the last two as
    segments of (text, mask), and whether the pair ``differs``: equal
    conversations leave two empty completions.  A null side has no turns.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    sides = pairs.select("id", *[F.coalesce(side, none).alias(side) for side in ("chosen", "rejected")])
    counted = sides.withColumn("shared_turns", shared_turns(F.col("chosen"), F.col("rejected")))

    def rest(side: str) -> Column:
        return completion(F.slice(side, F.col("shared_turns") + 1, F.size(side)))

    prompt = F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")), lambda t: F.concat(_head(t), _body(t)))
    return counted.select(
        "id",
        "shared_turns",
        F.array_join(prompt, "").alias("prompt"),
        rest("chosen").alias("chosen"),
        rest("rejected").alias("rejected"),
        (~F.col("chosen").eqNullSafe(F.col("rejected"))).alias("differs"),
    )
