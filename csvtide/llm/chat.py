"""Chat formatting from an event log.

A conversation is logged as events: a ``delta`` appends streamed text to a
message, an ``edit`` replaces the message's text so far, and a ``regenerate``
discards it, after which new deltas build it anew.  Events are folded into
final messages in sequence order, and the messages, in the order in which
they began, are rendered.

A turn is rendered as ``<s>role[INST]text[/INST]</s>``.  Inside roles and
texts the characters that could start a control string are escaped:
``\\`` becomes ``\\s``, ``<`` becomes ``\\l`` and ``[`` becomes ``\\b``, so a
text can say anything and is read back exactly.  Assistant texts alone bear
loss.

A null role or text counts as empty, and an event with a null sequence
number comes first.  Events of equal number follow the order delta, regenerate,
edit, and then that of their texts.  Everything here is built from Spark's own column
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPES = [("\\", "\\s"), ("<", "\\l"), ("[", "\\b")]
BEGIN, TEXT, END, CLOSE = "<s>", "[INST]", "[/INST]", "</s>"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def messages_as_events(messages: DataFrame) -> DataFrame:
    """The event log of finished messages (conv_id, turn, role, text): one delta for each row.

    Repeated rows are messages of their own, told apart by a running number.
    """
    copies = messages.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "conv_id",
        F.struct("turn", "role", F.xxhash64("text").alias("hash"), "copy").alias("message"),
        F.col("turn").alias("seq"),
        F.lit("delta").alias("action"),
        "role",
        "text",
    )


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events (conv_id, message, seq, action, role, text) into (conv_id, message, first_seq, role, text)."""
    resets = F.col("action").isin("edit", "regenerate")
    rank = F.when(F.col("action") == "regenerate", 1).when(F.col("action") == "edit", 2).otherwise(0)
    event = F.struct("seq", rank.alias("rank"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(event)).alias("log"), F.max(F.when(resets, F.struct("seq", rank.alias("rank")))).alias("reset"))
    # Only what follows the last reset counts, and of several edits at that place the last.
    after = F.filter("log", lambda e: F.col("reset").isNull() | (F.struct(e["seq"], e["rank"]) > F.col("reset")))
    edit = F.array_max(F.filter("log", lambda e: (e["rank"] == 2) & (F.struct(e["seq"], e["rank"]) == F.col("reset"))))
    return log.select(
        "conv_id", "message", F.col("log")[0]["seq"].alias("first_seq"), F.col("log")[0]["role"].alias("role"),
        F.concat(F.coalesce(edit["text"], F.lit("")), F.array_join(F.transform(after, lambda e: e["text"]), "")).alias("text"),
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, pieces) of every conversation.

    ``pieces`` (text, loss) joined together are ``formatted``; ``loss`` marks
    those a model is trained to write.
    """
    turn = F.struct("first_seq", "message", "role", "text")
    turns = final_messages(events).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(BEGIN), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
        piece(escape(t["text"]), t["role"] == LOSS_ROLE),
        piece(F.lit(END + CLOSE), F.lit(False)),
    )))
    rendered = turns.select("conv_id", pieces.alias("pieces"))
    return rendered.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The (role, text) structs that a formatted conversation was made of."""
    turns = F.filter(F.split(formatted, CLOSE), lambda t: t != "")
    field = lambda t, start, end: unescape(F.substring_index(F.substring_index(t, end, 1), start, -1))
    return F.transform(turns, lambda t: F.struct(field(t, BEGIN, TEXT).alias("role"), field(t, TEXT, END).alias("text")))


def read_loss_text(pieces: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
