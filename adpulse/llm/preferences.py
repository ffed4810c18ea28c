"""Chat formatting: preference pairs as one prompt and two masked completions.

The turns that a chosen and a rejected conversation share from the start are
rendered once, as the prompt.  What follows is rendered for each side, with the
character spans that carry loss: the assistant's turns and their end marks.

A null conversation counts as one without turns, a null role or text as an
empty one.  Turns are equal if role and text are.  Conversations that are equal
throughout give two empty completions, and the pair is marked as not different.
Rows that repeat are each rendered.  Marks of the template that occur inside a
turn's text are broken up, so a text cannot open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _turns(column: str) -> Column:
    clean = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    return F.transform(
        F.coalesce(F.col(column), F.array()),
        lambda t: F.struct(clean(t["role"]).alias("role"), clean(t["text"]).alias("text")),
    )


def _rendered(turns: Column) -> Column:
    """One string per turn, in the template's form."""
    safe = lambda c: F.replace(F.replace(c, F.lit(OPEN), F.lit("<| im_start |>")), F.lit(CLOSE), F.lit("<| im_end |>"))
    return F.transform(
        turns, lambda t: F.concat(F.lit(OPEN), safe(t["role"]), F.lit("\n"), safe(t["text"]), F.lit(CLOSE + "\n"))
    )


def _loss_spans(turns: Column, rendered: Column) -> Column:
    """Start and end of what the assistant wrote, in characters of the completion."""
    start = F.lit(0)
    state = F.struct(start.cast("int").alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        end = acc["at"] + F.length(pair["rendered"])
        # The loss covers the text and its end mark, neither the header nor the last line feed.
        head = F.length(F.lit(OPEN)) + F.length(pair["turns"]["role"]) + 1
        span = F.struct((acc["at"] + head).cast("int").alias("start"), (end - 1).cast("int").alias("end"))
        spans = F.when(pair["turns"]["role"] == "assistant", F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct(end.cast("int").alias("at"), spans.alias("spans"))

    return F.aggregate(F.arrays_zip(turns.alias("turns"), rendered.alias("rendered")), state, step, lambda acc: acc["spans"])


def format_preferences(pairs: DataFrame, key: str = "pair_id") -> DataFrame:
    """One training row per row of ``pairs (key, chosen, rejected)``.

    ``chosen`` and ``rejected`` are arrays of turns with ``role`` and ``text``.
    The work is a projection: no shuffle, whatever the size of the table.
    """
    rows = pairs.select(F.col(key), _turns("chosen").alias("c"), _turns("rejected").alias("r"))
    same = F.transform(F.arrays_zip("c", "r"), lambda p: p["c"].eqNullSafe(p["r"]))
    shared = F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)).cast("int") - 1
    rows = rows.withColumn("n_prompt_turns", shared)
    rest = lambda c: F.slice(c, F.col("n_prompt_turns") + 1, F.greatest(F.size(c), F.lit(1)))
    rows = rows.select(
        key, "n_prompt_turns", F.slice("c", F.lit(1), F.col("n_prompt_turns")).alias("p"), rest("c").alias("c"), rest("r").alias("r")
    )
    rows = rows.select("*", *[_rendered(F.col(c)).alias(f"{c}_text") for c in "pcr"])
    return rows.select(
        key,
        "n_prompt_turns",
        F.array_join("p_text", "").alias("prompt"),
        F.array_join("c_text", "").alias("chosen"),
        _loss_spans(F.col("c"), F.col("c_text")).alias("chosen_loss"),
        F.array_join("r_text", "").alias("rejected"),
        _loss_spans(F.col("r"), F.col("r_text")).alias("rejected_loss"),
        ((F.size("c") > 0) | (F.size("r") > 0)).alias("different"),
    )
