"""Conversations rebuilt from event logs and formatted for training.

A log has one row per event of a conversation, numbered in order. Events open a message,
append to it while it is streamed, replace its text or ask for it anew; what remains after
the last event are the final messages. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Marks around a turn: START role newline text END newline.
START, END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates: "<|", "<s>", "</s>", "[INST]" and "[/INST]".
# Inside texts they get a backslash after their first character, and those that have
# backslashes there already get one more, so that taking one away restores every text.
_CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def turns_as_events(turns: DataFrame) -> DataFrame:
    """A log (conv_id, seq, message, event, role, text) from a table of finished turns
    (conv_id, turn, role, text): each row opens a message. Rows with the same turn follow
    each other by role and text; a null turn comes first."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("bigint")
    return turns.select("conv_id", number.alias("seq"), number.alias("message"), F.lit("open").alias("event"), "role", "text")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of the messages that a log leaves.

    ``event`` is ``open`` (a new message with its first text), ``delta`` (more text of a
    message), ``edit`` (its text is replaced) or ``regenerate`` (its text is dropped and
    deltas that follow write it anew). An edit or a regeneration also removes the messages
    that were opened after the message and before the event, for they answered a text that
    is gone. Null texts and roles are empty. Events of one ``seq`` count once if equal in
    all columns. Events of a message that was never opened make a message without role.
    """
    log = events.select(
        "conv_id", "seq", "message", F.coalesce("event", F.lit("delta")).alias("event"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id").dropDuplicates()
    parts = F.array_sort(F.collect_list(F.struct("seq", "event", "text")))
    reset = F.max(F.when(F.col("event") != "delta", F.col("seq")))
    messages = log.groupBy("conv_id", "message").agg(
        F.min("seq").alias("position"), reset.alias("reset"), parts.alias("parts"),
        F.coalesce(F.min_by("role", "seq"), F.lit("")).alias("role"),
    )
    kept = F.filter("parts", lambda p: F.coalesce(p.seq >= F.col("reset"), F.lit(True)))
    text = F.array_join(F.transform(kept, lambda p: F.when(p.event == "regenerate", "").otherwise(p.text)), "")
    earlier = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    answered = F.max("reset").over(earlier)
    return (
        messages.withColumn("answered", answered).where("answered is null or answered < position")
        .select("conv_id", "position", "role", text.alias("text"))
    )


def formatted(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``loss_spans`` are (start, length) in code points of ``formatted``: the assistant's
    texts, which a model learns to write. A conversation becomes one value and must fit in
    one row; the messages themselves are put together before, each on its own.
    """
    role = F.regexp_replace(F.regexp_replace("role", r"\\", r"\\\\"), "\n", r"\\n")
    head = F.concat(F.lit(START), escaped(role), F.lit("\n"))
    turns = messages.select("conv_id", "position", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(END + "\n")))
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    turns = turns.withColumn("span", F.struct(start.alias("start"), F.length("body").cast("bigint").alias("length")))
    rows = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "turn", "role", "span"))).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t.role == "assistant"), lambda t: t.span)
    return rows.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t.turn), "").alias("formatted"), spans.alias("loss_spans"))


def format_log(events: DataFrame) -> DataFrame:
    """Final conversations of an event log, formatted: conv_id, formatted, loss_spans."""
    return formatted(final_messages(events))


def parsed_turns(text: Column) -> Column:
    """The turns of a formatted conversation, read back: array of (role, text)."""
    pieces = F.split(text, r"<\|im_end\|>\n", -1)
    heads = F.slice(pieces, F.lit(1), F.greatest(F.size(pieces) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        inner = F.substring(piece, len(START) + 1, 2**31 - 1)
        cut = F.instr(inner, "\n")
        role = unescaped(F.substring(inner, F.lit(1), cut - 1))
        role = F.regexp_replace(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        return F.struct(role.alias("role"), unescaped(F.substring(inner, cut + 1, F.lit(2**31 - 1))).alias("text"))

    return F.transform(heads, turn)


def masked_text(text: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(
        spans, lambda s: unescaped(F.substring(text, (s.start + 1).cast("int"), s.length.cast("int")))), "")


def digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: number of turns, digest of
    roles and texts, length and digest of the text under the loss mask, length in all."""
    read = conversations.select(
        "conv_id", "formatted", parsed_turns(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
