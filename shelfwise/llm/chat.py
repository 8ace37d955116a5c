"""Conversations as training text, with a mask of what is learned.

A conversation becomes one string. Adjacent turns of one role share a block::

    <|turn|>assistant<|text|>first text<|next|>second text<|end|>

Control strings inside texts are broken by a backslash after their first
character, which reading back removes. Texts of the learning role are what the
loss mask covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"
LEARNED_ROLE = "assistant"

# Openings of control strings: of this template, and of others whose tokenizers
# reserve <s>, </s>, [INST] and <<SYS>>. Backslashes already there are kept.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|<?/?SYS>>)"
_BROKEN = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|<?/?SYS>>)"


def escape(text: Column) -> Column:
    """Break control strings; ``unescape`` undoes exactly that."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _BROKEN, "$1$2$3")


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conv_id: its segments, an array of (text, learned).

    ``turns`` has conv_id, turn, role and text; rows are put in the order of
    turn (ties: role, then text), and other columns are ignored. A null text or
    role counts as empty; rows with a null conv_id form one conversation. The
    segments' texts, joined, are the formatted conversation (``full_text``);
    ``learned`` marks those under the loss mask, one per turn of
    ``learned_role``. Segments stay apart so that a tokenizer can encode each
    with its mask.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(turn: Column, at: Column) -> Column:
        before = F.try_element_at("turns", F.when(at > 0, at).otherwise(F.size("turns") + 1))
        opening = F.concat(F.when(at > 0, F.lit(END)).otherwise(F.lit("")), F.lit(TURN), escape(turn.role), F.lit(TEXT))
        lead = F.when(before.role == turn.role, F.lit(NEXT)).otherwise(opening)
        return F.array(
            F.struct(lead.alias("text"), F.lit(False).alias("learned")),
            F.struct(escape(turn.text).alias("text"), (turn.role == learned_role).alias("learned")),
        )

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")))
    return grouped.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), closing).alias("segments"))


def full_text(segments: str) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def learned_text(segments: str) -> Column:
    """What the loss mask covers, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.learned), lambda s: unescape(s.text)), "")


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""

    def block(text: Column) -> Column:
        role = unescape(F.substring_index(text, TEXT, 1))
        body = F.regexp_replace(text, r"(?s)^.*?<\|text\|>|<\|end\|>\n$", "")
        return F.transform(F.split(body, r"<\|next\|>", -1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|turn\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), block))
