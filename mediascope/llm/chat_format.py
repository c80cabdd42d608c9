"""Chat turns as training text, proved by a round trip through the grammar of the template.

A turn is ``<|im_start|>role``, a line end, its text, ``<|im_end|>`` and a line end. Each rendered turn is parsed again.
If the parser doesn't recover the turn exactly, its content conflicts with the template and is escaped: a backslash goes
into each control string, also into those that have some already, so that the parser can take it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Stands for a line end within a role.
BREAK = "<|nl|>"
NAMES = "im_start|im_end|nl"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"<(\\*+)\|({NAMES})\|>", r"<$1\\|$2|>")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(\\*+)\|({NAMES})\|>", "<$1|$2|>")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of formatted text. A control string always has its meaning, wherever it stands."""
    after_starts = F.split(formatted, r"<\|im_start\|>")
    turns = F.transform(F.slice(after_starts, 2, F.size(after_starts)), lambda x: F.substring_index(x, END, 1))

    def turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescaped(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    return F.transform(turns, turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) for each conversation of ``turns`` (conv_id, turn, role, text).

    ``loss_spans`` are the code points of ``formatted`` that hold texts of ``trained_role``. Turns stand in the order of
    ``turn``, null first, then of role and text; equal rows are turns of their own. Null roles and texts are empty, and
    rows without a conversation id form one conversation. Further columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("plain", rendered(F.col("role"), F.col("text")))
    same = lambda column: parsed(F.col(column)) == F.array(F.struct("role", "text"))
    safe_role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(BREAK))
    turns = turns.withColumn("safe", F.when(same("plain"), F.col("plain")).otherwise(rendered(safe_role, escaped(F.col("text")))))
    recovered = F.when(same("safe"), F.col("safe")).otherwise(F.raise_error(F.lit("a turn can't be recovered from its formatted text")))
    # Where the text lies within the turn: after the first line, before the end mark.
    begins = F.length(F.substring_index("safe", "\n", 1)) + 1
    ends = F.length("safe") - len(END) - 1
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.length("safe")).over(earlier), F.lit(0))
    own = F.struct(at.alias("at"), recovered.alias("safe"), (at + begins).alias("start"), (at + ends).alias("end"), (F.col("role") == trained_role).alias("trained"))
    whole = turns.select("conv_id", own.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select(
        "conv_id", F.array_join(F.col("turns.safe"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda x: x["trained"]), lambda x: F.struct(x["start"], x["end"])).alias("loss_spans"))


def conversation_digests(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """What a reader recovers from each formatted conversation: turns, and the text under the loss mask."""
    masked = F.transform("loss_spans", lambda x: unescaped(F.substring(F.col("formatted"), (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int"))))
    read = format_conversations(turns, trained_role).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"), parsed(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("trained"))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"), F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
