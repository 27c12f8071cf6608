"""Chat formatting whose output reads back to exactly the turns it was made from.

Each turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. A turn is rendered as
it is and parsed again; where the parser does not recover it, because its text
holds control strings or looks escaped, the text is escaped (``<|`` becomes
``<\\|``, one more backslash where there are some already) and is then recovered.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"<\|\w+\|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def heading(role: Column) -> Column:
    """Start of a turn; marks and white space in a role are percent-encoded."""
    return F.concat(F.lit("<|im_start|>"), F.url_encode(role), F.lit("\n"))


def render(role: Column, body: Column) -> Column:
    return F.concat(heading(role), body, F.lit("<|im_end|>\n"))


def parse(formatted: Column) -> Column:
    """Turns of a formatted text, as an array of ``role, text``.

    Control strings cut the text, and every second part is a turn. A control
    string inside a text therefore changes what is read.
    """
    parts = F.split(formatted, CONTROL, -1)
    turns = F.filter(parts, lambda part, at: at % 2 == 1)
    return F.transform(turns, lambda turn: F.struct(
        F.url_decode(F.substring_index(turn, "\n", 1)).alias("role"),
        unescape(F.substring(turn, F.instr(turn, "\n") + 1, F.length(turn))).alias("text")))


def format_chats(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation from rows of ``conv_id, turn, role, text``.

    Returns ``conv_id, formatted, loss_spans``: the spans (``start, length``, in
    characters from 0) hold the texts of assistant turns, as they stand in the
    formatted text. Turns come in the order of ``turn``, ties by role and text;
    repeated rows are repeated turns; a null role or text is empty; null ids form one
    conversation. Other columns are left out.
    """
    turn = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text"))
    plain = turn.withColumn("same", parse(render(F.col("role"), F.col("text"))) == source)
    shown = plain.select("conv_id", "turn", "role", "text",
                         F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    width = F.length(heading(F.col("role"))) + F.length("body") + F.lit(len("<|im_end|>\n"))
    placed = shown.withColumn("place", F.coalesce(F.sum(width.cast("long")).over(order), F.lit(0)))
    learnt = F.when(F.col("role") == LEARNT_ROLE, F.struct(
        (F.col("place") + F.length(heading(F.col("role")))).alias("start"),
        F.length("body").cast("long").alias("length")))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(
            "place", render(F.col("role"), F.col("body")).alias("shown")))), lambda t: t["shown"]), "").alias("formatted"),
        F.sort_array(F.collect_list(learnt)).alias("loss_spans"))


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of formatted chats, taken from their formatted text and spans alone."""
    turns = parse(F.col("formatted"))
    learnt = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    return (chats.withColumn("turns", turns).withColumn("learnt", learnt).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars")))
