"""Format conversations as training text, in Spark expressions only.

A run of turns with the same role becomes one block:

    <|turn|>user<|text|>first text<|next|>second text<|end|>

Strings that steer this or another common template are escaped inside roles
and texts by a backslash after their first character, and backslashes are
doubled, so every conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
# What is escaped: the start of this template's marks, and the marks of other chat templates.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for c in CONTROLS:
        text = F.replace(text, F.lit(c), F.lit(f"{c[0]}\\{c[1:]}"))
    return text


def unescape(text: Column) -> Column:
    for c in CONTROLS:
        text = F.replace(text, F.lit(f"{c[0]}\\{c[1:]}"), F.lit(c))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def format_chats(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                 text: str = "text", learn: str = "assistant") -> DataFrame:
    """One row per conversation: its id, `formatted` and `segments`.

    `segments` holds the same text cut into pieces (text, loss): joined they
    give `formatted`, and `loss` marks what a model is trained on, the texts
    of role `learn`.

    Turns are sorted by `order`; rows that share it (repeats included) follow
    by role, then text, and all stay. Null order values come first. A null
    role or text counts as empty; rows with a null id form one conversation.
    Other columns are ignored.
    """
    blank = F.lit("")
    t = F.struct(F.col(order).alias("turn"), F.coalesce(F.col(role), blank).alias("role"), F.coalesce(F.col(text), blank).alias("text"))
    chats = turns.groupBy(F.col(conversation).alias("conv_id")).agg(F.sort_array(F.collect_list(t)).alias("turns"))

    def pieces(all_turns: Column) -> Column:
        def one(turn: Column, i: Column) -> Column:
            joins = (i > 0) & (F.get(all_turns, i - 1)["role"] == turn["role"])
            last = F.coalesce(F.get(all_turns, i + 1)["role"] != turn["role"], F.lit(True))
            head = F.when(joins, F.lit(NEXT)).otherwise(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)))
            return F.array(
                F.struct(head.alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learn).alias("loss")),
                F.struct(F.when(last, F.lit(END)).otherwise(blank).alias("text"), F.lit(False).alias("loss")))
        return F.flatten(F.transform(all_turns, one))

    chats = chats.select("conv_id", pieces(F.col("turns")).alias("segments"))
    return chats.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text), in order."""
    def block(b: Column) -> Column:
        halves = F.split(b, r"<\|text\|>")
        body = F.replace(halves[1], F.lit(END), F.lit(""))
        return F.transform(F.split(body, r"<\|next\|>"), lambda t: F.struct(unescape(halves[0]).alias("role"), unescape(t).alias("text")))
    blocks = F.split(formatted, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.greatest(F.size(blocks) - 1, F.lit(0))), block))
