"""Conversations as training text, proven readable by parsing them back.

A turn is rendered as ``<|im_start|>role``, a line break, its text and
``<|im_end|>``.  Text that holds such a mark would break the grammar, so each turn
is parsed back right after rendering; if the result differs from the source, its
marks are escaped, which the parser undoes.  Built-in functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash between every ``<`` and ``|``, so that no mark remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _header(role: Column) -> Column:
    """A role as one line without marks; unusual ones are percent-encoded."""
    return F.when(role.rlike(r"^[A-Za-z0-9_-]*\z"), role).otherwise(F.concat(F.lit("%"), F.url_encode(role)))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array<struct<role, text>>."""
    def turn(piece: Column) -> Column:
        header = F.substring_index(piece, "\n", 1)
        body = F.substring_index(F.substr(piece, F.length(header) + 2), END, 1)
        role = F.when(header.startswith("%"), F.url_decode(F.substr(header, F.lit(2)))).otherwise(header)
        return F.struct(role.alias("role"), unescape(body).alias("text"))
    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def formatted_text(segments: Column) -> Column:
    """A conversation's whole text from its segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text that the model is trained to produce, as it was in the source."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id and segments, array<struct<text, loss>>: the formatted text in
    pieces, with loss true for exactly the assistant's own text.  Turns go by turn
    number (null first), then role and text.  A null role or text is read as an
    empty one, a repeated row is a repeated turn, and rows with a null conv_id are
    one conversation.  Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    render = lambda body: F.concat(F.lit(START), F.col("header"), F.lit("\n"), body, F.lit(END + "\n"))
    turns = (conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
             .withColumn("header", _header(F.col("role"))))
    same = parse_turns(render(F.col("text"))) == F.array(F.struct("role", "text"))
    turns = turns.select("conv_id", "turn", "role", "header", F.when(same, F.col("text")).otherwise(escape(F.col("text"))).alias("body"))

    def segments(t: Column) -> Column:
        piece = lambda x, loss: F.struct(x.alias("text"), F.lit(loss).alias("loss"))
        opening, closing = F.concat(F.lit(START), t["header"], F.lit("\n")), F.lit(END + "\n")
        return (F.when(t["role"] == TRAINED_ROLE, F.array(piece(opening, False), piece(t["body"], True), piece(closing, False)))
                .otherwise(F.array(piece(F.concat(opening, t["body"], closing), False))))

    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "body", "header"))).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and sum up what was read.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line
    break of each turn), loss_chars, loss_sha256 and formatted_chars.
    """
    read = (format_conversations(conversations)
            .select("conv_id", formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss"))
            .withColumn("turns", parse_turns(F.col("formatted"))))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
