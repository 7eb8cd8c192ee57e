r"""Formatting conversations for training, and reading them back, with Spark expressions alone.

Adjacent turns of one role share a block, and a conversation is the row of its blocks::

    <|turn|>user<|text|>one text<|next|>another text<|end|>

Control strings that stand in a text or role, these marks and other common templates' alike, get a
backslash after their first character (``<\|turn|>``, ``[\INST]``); where backslashes stand there
already, one is added.  So no text can pass for a mark, and reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED = "assistant"
# What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"(\||/?s>|/?INST\])"
BLOCKS = "array<struct<role:string,texts:array<string>>>"
SPANS = "struct<at:int,spans:array<struct<start:int,length:int>>>"


def escape(text: Column) -> Column:
    """``text`` with one more backslash inside every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL, "$1$2$3")


def _merge(blocks: Column, turn: Column) -> Column:
    """``blocks`` with a turn added, to the last block if that has the same role."""
    last = F.try_element_at(blocks, F.lit(-1))
    longer = F.struct(turn["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
    new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    return (F.when(last["role"] == turn["role"], F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(longer)))
            .otherwise(F.concat(blocks, F.array(new))))


def _pieces(block: Column) -> Column:
    """A block as pieces of the formatted text, each with whether a model learns to write it."""
    mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("learned"))
    head = F.concat(F.lit("<|turn|>"), escape(block["role"]), F.lit("<|text|>"))
    texts = F.transform(block["texts"], lambda t, i: F.array(
        mark(F.when(i == 0, head).otherwise(F.lit("<|next|>"))),
        F.struct(escape(t).alias("text"), (block["role"] == LEARNED).alias("learned"))))
    return F.concat(F.flatten(texts), F.array(mark(F.lit("<|end|>"))))


def _add_span(done: Column, piece: Column) -> Column:
    span = F.struct((done["at"] + 1).alias("start"), F.length(piece["text"]).alias("length"))
    return F.struct((done["at"] + F.length(piece["text"])).alias("at"),
                    F.when(piece["learned"], F.concat(done["spans"], F.array(span)))
                    .otherwise(done["spans"]).alias("spans"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` from rows ``conv_id, turn, role, text``.

    ``loss_spans`` is the loss mask: start (from 1) and length of each assistant text in
    ``formatted``, in characters.  Turns go by ``turn`` (null first), rows of one turn by role and
    text, and repeated rows stay.  A null text or role is empty; a null ``conv_id`` is a
    conversation of its own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.aggregate("turns", F.array().cast(BLOCKS), _merge).alias("blocks"))
            .select("conv_id", F.flatten(F.transform("blocks", _pieces)).alias("pieces"))
            .select("conv_id", F.array_join("pieces.text", "").alias("formatted"),
                    F.aggregate("pieces", F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(SPANS),
                                _add_span, lambda done: done["spans"]).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of ``(role, text)``."""
    blocks = F.split(formatted, r"<\|end\|>")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, len("<|turn|>") + 1, 2**31 - 1), r"<\|text\|>")
        return F.transform(F.split(parts[1], r"<\|next\|>"), lambda t: F.struct(
            unescape(parts[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return sizes and digests of what was read."""
    read = (format_conversations(turns)
            .select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                    read_turns(F.col("formatted")).alias("turns"),
                    learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
