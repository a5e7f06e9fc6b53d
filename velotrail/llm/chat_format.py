"""Conversations as training texts, with the parts that a model learns to say.

A text is a run of turns:  ``<|im_start|>role<|im_sep|>text<|im_end|>``.
Turns in a row by the same role become one, with ``<|im_next|>`` between their
texts.  Control strings inside roles and texts are escaped with a backslash
behind their first character, so that no user can end a turn; ``unescaped``
takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
# Control strings of this and other common templates, without their first character.
CONTROL = r"\|im_(?:start|sep|next|end)\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def formatted(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
              text: str = "text", *, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, n_turns, formatted, loss_spans), one row per conversation.

    ``loss_spans`` holds the start and length, in code points of ``formatted``,
    of each text by ``learned_role``.  Rows are ordered by turn, null first, then
    by role and text; repeated rows are turns of their own.  A null role or text
    is empty.  Rows without a conv_id are left out.
    """
    order = ("turn", "role", "text")
    turns = conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        *(escaped(F.coalesce(F.col(c), F.lit(""))).alias(name) for c, name in ((role, "role"), (text, "text"))))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*order))).alias("turns"))
    # A block begins where the role changes; it ends where the next one begins.
    begins = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                      lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    ends = F.concat(F.slice("begins", 2, F.size("begins")), F.array(F.size("turns")))
    blocks = F.transform(F.arrays_zip(F.col("begins").alias("begin"), ends.alias("end")), lambda b: F.struct(
        F.get("turns", b["begin"])["role"].alias("role"),
        F.transform(F.slice("turns", b["begin"] + 1, b["end"] - b["begin"]), lambda t: t["text"]).alias("texts")))
    written = F.transform("blocks", lambda b: F.concat(
        F.lit(START), b["role"], F.lit(SEPARATOR), F.array_join(b["texts"], NEXT), F.lit(END)))
    joined = (sorted_turns.withColumn("begins", begins).withColumn("blocks", blocks)
              .select("conv_id", F.size("turns").cast("long").alias("n_turns"), "blocks", F.array_join(written, "").alias("formatted")))
    return joined.select("conv_id", "n_turns", "formatted", _spans(learned_role).alias("loss_spans"))


def _spans(learned_role: str) -> Column:
    """Start and length of the learned texts, from one pass over the blocks."""
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def after_text(state: Column, text: Column) -> Column:
        span = F.struct(state["at"].alias("start"), F.length(text).alias("length"))
        return F.struct((state["at"] + F.length(text) + len(NEXT)).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def after_block(state: Column, block: Column) -> Column:
        first = state["at"] + len(START) + F.length(block["role"]) + len(SEPARATOR)
        chars = F.length(F.array_join(block["texts"], NEXT))
        learned = F.aggregate(block["texts"], F.struct(first.alias("at"), state["spans"].alias("spans")), after_text)["spans"]
        return F.struct((first + chars + len(END)).alias("at"),
                        F.when(block["role"] == learned_role, learned).otherwise(state["spans"]).alias("spans"))

    return F.aggregate("blocks", nothing, after_block)["spans"]


def read_back(formatted_text: Column | str) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted_text, r"<\|im_start\|>"), lambda b, i: i > 0)
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.regexp_replace(F.substring_index(b, END, 1), r"^(?s:.*?)<\|im_sep\|>", ""), r"<\|im_next\|>"),
        lambda text: F.struct(unescaped(F.substring_index(b, SEPARATOR, 1)).alias("role"), unescaped(text).alias("text")))))


def digests(chats: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of formatted conversations, read back from the formatted texts.

    ``turns_sha256`` covers role, line feed, text, line feed per turn;
    ``loss_sha256`` all text under the loss mask.
    """
    turns = F.array_join(F.transform(read_back("formatted"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    return (chats.withColumn("learned", learned)
            .select("conv_id", F.size(read_back("formatted")).cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
