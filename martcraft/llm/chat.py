"""Format conversations for training, and read them back, with Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>\n"
CHUNK_TURNS = 200


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where ``use`` needs it for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def escape(text: Column) -> Column:
    """No control string can occur in an escaped text: each of them begins with ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation: conv_id, formatted, loss_spans.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are sorted by turn, then role and text, nulls first; null roles and
    texts count as empty.  Adjacent turns of one role become one block whose
    texts stay apart by a mark, so the turns can be read back.  ``loss_spans``
    has start (from 0) and length, in characters, of every text of
    ``learn_role``.  Turns without a conv_id form one conversation.  Repeated
    turns are kept.

    A conversation is one row of the result and is therefore put together in
    one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # Every turn opens with its role, or with the part mark if the role before it is the same.
    pieces = F.transform("turns", lambda t, i: F.struct(
        F.when(t["role"] == F.get("turns", i - 1)["role"], F.lit(PART))
        .otherwise(F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(TURN), escape(t["role"]), F.lit(TEXT)))
        .alias("before"), escape(t["text"]).alias("text"), (t["role"] == learn_role).alias("learn")))
    nowhere = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add_piece(s: Column, p: Column) -> Column:
        start = s["at"] + F.length(p["before"])
        return F.struct((start + F.length(p["text"])).alias("at"), F.when(p["learn"], F.array_append(
            s["spans"], F.struct(start.alias("start"), F.length(p["text"]).alias("length")))).otherwise(s["spans"]).alias("spans"))

    # Appending copies an array, so spans are listed for a chunk of turns at a time, from the chunk's beginning.
    chunks = F.transform(F.sequence(F.lit(1), F.size("pieces"), F.lit(CHUNK_TURNS)),
                         lambda k: F.aggregate(F.slice("pieces", k, CHUNK_TURNS), nowhere, add_piece))
    starts = F.aggregate("chunks", F.array(F.lit(0)), lambda s, c: F.array_append(s, F.element_at(s, -1) + c["at"]))
    spans = _let(starts, lambda at: F.flatten(F.transform("chunks", lambda c, k: F.transform(c["spans"], lambda s: F.struct(
        (F.get(at, k) + s["start"]).alias("start"), s["length"].alias("length"))))))
    joined = F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"])), ""), F.lit(END))
    return (ordered.select("conv_id", pieces.alias("pieces")).select("conv_id", joined.alias("formatted"), chunks.alias("chunks"))
            .select("conv_id", "formatted", spans.alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of role and text."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(block, TEXT, 1), F.lit(TURN), F.lit("")))
        texts = F.split(F.substring_index(block, TEXT, -1), r"<\|part\|>")
        return _let(role, lambda r: F.transform(texts, lambda t: F.struct(r.alias("role"), unescape(t).alias("text"))))

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between.

    Spans count characters.  They are cut from a form with four bytes for each
    character, where any place is reached at once; the letter before each span
    keeps a byte order mark at its beginning from being taken for one.
    """
    letter = F.encode(F.lit("x"), "UTF-32")
    return _let(F.encode(formatted, "UTF-32"), lambda wide: F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(
        F.decode(F.concat(letter, F.substring(wide, 4 * s["start"] + 1, 4 * s["length"])), "UTF-32"), 2, 2147483647))), ""))
