"""Training examples from conversations: one for each assistant turn, with all turns before it as context.

A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line feed.  Inside texts a
backslash is doubled and ``<|`` becomes ``<\\|``, so no text can open or close a turn, and reading restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """The text without ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text before :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def examples(turns: DataFrame) -> DataFrame:
    """(conv_id, example, formatted, loss_start, loss_chars) from rows (conv_id, turn, role, text).

    ``loss_start`` (from 1) and ``loss_chars`` mark the escaped reply, the only trainable text.  Turns after the last
    reply go into a closing row with no trainable text, so every conversation can be read back.  Turns are in order of
    turn (null last), role and text; repeated rows stay; null roles and texts are empty; a line feed in a role becomes
    a space.  Examples repeat their context, so the output grows with the square of a conversation's turns.
    """
    row = F.struct(F.col("turn").isNull().alias("last"), "turn", F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    head = lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit("\n"))
    shown = F.transform("turns", lambda t: F.concat(head(t), escape(t["text"]), F.lit(END)))
    talks = talks.select("conv_id", "turns", shown.alias("shown"), F.posexplode("turns").alias("example", "reply"))
    trained = F.col("reply.role") == "assistant"
    talks = talks.where(trained | (F.col("example") == F.size("turns") - 1))
    context = F.array_join(F.slice("shown", F.lit(1), F.col("example")), "")
    return talks.select(
        "conv_id", "example", F.concat(context, F.element_at("shown", F.col("example") + 1)).alias("formatted"),
        F.when(trained, F.length(context) + F.length(head(F.col("reply"))) + 1).otherwise(1).alias("loss_start"),
        F.when(trained, F.length(escape(F.col("reply.text")))).otherwise(0).alias("loss_chars"))


def read_examples(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, replies, formatted_chars): turns (role, text) and trained texts read from the examples."""
    reply = unescape(F.substring("formatted", F.col("loss_start"), F.col("loss_chars")))
    parts = F.filter(F.split("whole", r"<\|im_end\|>\n"), lambda p: p != "")
    body = lambda p: F.substring(p, F.lit(len(START) + 1), F.length(p))
    role = lambda p: F.substring_index(body(p), "\n", 1)
    return (formatted.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"), F.sum(F.length("formatted")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.when(F.col("loss_start") > 1, F.struct("example", reply.alias("text"))))).alias("said"))
        .select("conv_id", F.transform(parts, lambda p: F.struct(unescape(role(p)).alias("role"), unescape(F.substring(
            body(p), F.length(role(p)) + 2, F.length(p))).alias("text"))).alias("turns"),
            F.col("said.text").alias("replies"), "formatted_chars"))
