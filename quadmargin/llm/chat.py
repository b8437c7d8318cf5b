"""Chat formatting: one training string per conversation, with a loss mask, from one row per turn.

Turns are collected per conversation, sorted, merged where neighbours share a role, and joined with
column expressions only.  The template is::

    <|im_start|>ROLE\\nTEXT<|im_next|>TEXT<|im_end|>\\n ...

``<|im_next|>`` stands between the texts of merged turns, so the original turns can be read back.  Control
strings inside roles and texts are escaped: a backslash goes between ``<`` and ``|`` (``<|`` becomes ``<\\|``,
``<\\|`` becomes ``<\\\\|``), so ``<|`` appears in the output only where the template wrote it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Make ``<|`` impossible inside ``text``, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(
    turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    train_on: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv``, ``formatted`` and its loss mask ``segments``.

    ``segments`` cuts ``formatted`` into consecutive pieces (``text``, ``loss``); joined, they are exactly
    ``formatted``, and the pieces with ``loss`` are the texts of ``train_on`` turns, one piece per turn.

    Null roles and texts count as empty.  Turns are ordered by number (null first), then role and text, so ties
    and repeated rows have a fixed order, and every row is kept.  Rows with a null conversation id form one
    conversation.  Other columns are ignored.  An empty table gives no rows.
    """
    rows = turns.select(
        F.col(conv).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    sorted_turns = rows.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    # the first turn of each run of equal roles, then the run itself as one merged turn
    starts = sorted_turns.withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    ))
    merged = starts.withColumn("merged", F.transform("starts", lambda start, k: F.struct(
        F.get("turns", start)["role"].alias("role"),
        F.transform(
            F.slice("turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start),
            lambda t: escape(t["text"]),
        ).alias("texts"),
    )))

    def piece(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def segments(m: Column) -> Column:
        no = F.lit(False)
        head = F.array(piece(F.concat(F.lit(START), escape(m["role"]), F.lit("\n")), no))
        body = F.flatten(F.transform(m["texts"], lambda t, i: F.array(
            piece(F.when(i > 0, NEXT).otherwise(""), no), piece(t, m["role"] == train_on),
        )))
        return F.concat(head, body, F.array(piece(F.lit(END + "\n"), no)))

    out = merged.select(F.col("conv").alias(conv), F.flatten(F.transform("merged", segments)).alias("segments"))
    return out.select(conv, F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The original turns of a formatted conversation, as an array of (role, text)."""
    def turns(block: Column) -> Column:
        cut = F.instr(block, "\n")
        body = F.substring(block, cut + F.lit(1), F.length(block) - cut - F.lit(len(END) + 1))
        role = unescape(F.substring(block, F.lit(1), cut - F.lit(1)))
        return F.transform(F.split(body, r"<\|im_next\|>", -1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.greatest(F.size(blocks) - 1, F.lit(0))), turns))


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped piece by piece and joined without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
