"""Format preference pairs: one prompt, and a chosen and a rejected completion with loss masks.

The prompt is the longest prefix of turns that both conversations share,
rendered once. What follows in each is its completion, as segments of text
that say whether they are trained on: what assistants say and the mark that
ends it are; role headers and other roles' turns are masked.

Text can't forge a turn: a bracket and bar that would open or close a marker get
a backslash between them, and one more where there are some already, so
``unescaped`` gives back the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENTS_TYPE = "array<struct<text:string,trained:boolean>>"
END_OF_TURN = "<|end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without anything that reads as a marker's beginning or end."""
    opened = F.regexp_replace(text, r"<(\\*)(?=\|)", r"<\\$1")
    return F.regexp_replace(opened, r"\|(\\*)(?=>)", r"|\\$1")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    closed = F.regexp_replace(text, r"\|\\(\\*)(?=>)", r"|$1")
    return F.regexp_replace(closed, r"<\\(\\*)(?=\|)", r"<$1")


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), escaped(F.coalesce(turn["role"], F.lit(""))), F.lit("|>\n"))


def _content(turn: Column) -> Column:
    return F.concat(escaped(F.coalesce(turn["text"], F.lit(""))), F.lit(END_OF_TURN))


def _segments(turns: Column) -> Column:
    parts = F.transform(
        turns,
        lambda t: F.array(
            F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
            F.struct(_content(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained")),
        ),
    )
    return F.flatten(parts).cast(SEGMENTS_TYPE)


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Two tables of ``(pair_id, turn, role, text)`` -> ``(pair_id, n_shared, prompt, chosen, rejected)``.

    Turns follow ``turn``, then role and text where it ties, nulls first; they
    are shared while role and text are equal (nulls equal nulls). Null roles and
    texts are rendered empty. A pair that only one table has gets an empty
    prompt and an empty other completion; equal conversations get two empty
    completions. Rows without pair_id are left out, other columns ignored.
    """
    turn = F.struct("turn", "role", "text")
    sides = [
        t.where("pair_id is not null").select("pair_id", turn.alias("turn"), F.lit(side).alias("is_chosen")) for t, side in ((chosen, True), (rejected, False))
    ]
    collected = sides[0].unionByName(sides[1]).groupBy("pair_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("is_chosen"), F.col("turn")))).alias("a"),
        F.sort_array(F.collect_list(F.when(~F.col("is_chosen"), F.col("turn")))).alias("b"),
    )
    equal = F.zip_with("a", "b", lambda x, y: x.isNotNull() & y.isNotNull() & x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    differs = F.array_position(equal, F.lit(False))
    shared = collected.withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int"))
    rest = lambda turns: F.slice(turns, F.col("n_shared") + 1, F.size(turns) + 1)
    return shared.select(
        "pair_id",
        "n_shared",
        F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n_shared")), lambda t: F.concat(_header(t), _content(t))), "").alias("prompt"),
        _segments(rest("a")).alias("chosen"),
        _segments(rest("b")).alias("rejected"),
    )
