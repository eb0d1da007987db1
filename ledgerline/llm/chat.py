r"""Conversations as single training texts with a loss mask, and the way back.

The turns of a conversation are ordered, neighbouring turns of one role share a
header, and all is joined to one text::

    ### user: How are you?</turn>
    ### assistant: Fine.</turn>And you?</turn>

``</turn>`` ends every turn, ``###`` at the start of a line opens a header. Inside
texts a backslash becomes ``\b``, a hash that would begin ``###`` becomes ``\h``
and the first character of ``</turn>`` becomes ``\l``, so neither control string
can occur there and every text comes back unchanged. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, END = "### ", "</turn>"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    text = F.regexp_replace(text, "#(?=##)", r"\\h")
    return F.replace(text, F.lit(END), F.lit("\\l" + END[1:]))


def unescape(text: Column) -> Column:
    for code, plain in (("\\h", "#"), ("\\l", "<"), ("\\c", ":"), ("\\b", "\\")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of rows (conv_id, turn, role, text): ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists start and end (characters from 0, end exclusive) of every
    assistant text in ``formatted``. A null text or role counts as empty. Turns of
    equal number are ordered by role and text, null numbers come first, and repeated
    rows stay. Rows without ``conv_id`` form one conversation. Other columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        header = F.concat(F.when(i > 0, "\n").otherwise(""), F.lit(HEADER),
                          F.replace(escape(turn["role"]), F.lit(":"), F.lit("\\c")), F.lit(": "))
        merged = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        return F.struct(F.when(merged, "").otherwise(header).alias("lead"), escape(turn["text"]).alias("body"),
                        (turn["role"] == "assistant").alias("loss"))

    def span(done: Column, p: Column) -> Column:
        start = done["length"] + F.length(p["lead"])
        end = start + F.length(p["body"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("length"),
                        F.when(p["loss"], F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("length"), F.lit([]).cast("array<struct<start:int,end:int>>").alias("spans"))
    return ordered.select("conv_id", F.transform("turns", piece).alias("pieces")).select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["lead"], p["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("pieces", none, span)["spans"].alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The (role, text) structs of a formatted conversation, one for each original turn."""

    def turns(block: Column) -> Column:
        bodies = F.split(block, END)
        role = F.substring_index(F.get(bodies, F.lit(0)), ": ", 1)
        return F.transform(
            F.slice(bodies, F.lit(1), F.size(bodies) - 1),
            lambda body, i: F.struct(unescape(role).alias("role"), unescape(
                F.when(i == 0, F.substr(body, F.length(role) + 3)).otherwise(body)).alias("text")))

    blocks = F.split(F.substr(formatted, F.lit(len(HEADER) + 1)), "\n" + HEADER)
    return F.flatten(F.transform(blocks, turns))


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe it by what is read back from the formatted text.

    Digests are SHA-256 in hex: of role and text of each turn, each followed by a
    line feed, and of all text that training takes loss on.
    """
    read_back = format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        parse_turns(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
