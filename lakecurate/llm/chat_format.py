"""Training texts from conversation logs: events folded into final messages, then rendered.

A log holds one event per row: ``message`` opens a message, ``delta`` appends streamed text to it,
``edit`` replaces its text, and ``regenerate`` does the same for an answer that was asked for again
and may be streamed by later deltas. Everything runs on Spark's own functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What stands before a turn's role, between role and text, and after the text.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that steer some model or tokenizer; none is left as it is inside a text.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

#: The first characters of control strings, each with a pattern of what may follow it.
_HEADS = {head: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == head) for head in "<["}


def escaped(text: Column) -> Column:
    """A text with a backslash put after the first character of each control string in it.

    If backslashes stand there already, one more is added, so ``unescaped`` gives back any text.
    """
    for head, rest in _HEADS.items():
        text = F.regexp_replace(text, rf"{re.escape(head)}(?=\\*(?:{rest}))", head + r"\\")
    return text


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    for head, rest in _HEADS.items():
        text = F.regexp_replace(text, rf"{re.escape(head)}\\(?=\\*(?:{rest}))", head)
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log (``conv_id``, ``turn``, ``seq``, ``kind``, ``role``, ``text``) into its messages.

    Events apply in order of ``seq`` (then kind, role and text) to the latest message opened for
    their conversation and turn; a turn whose first event opens none opens one by itself. Each
    ``message`` event opens a message, so repeated ones stay. A message has the role of its first
    event that names one, else an empty role; a null text counts as empty, a null kind as
    ``message``. Rows are ``conv_id``, ``turn``, ``seq`` (of the first event), ``role``, ``text``.
    """
    kind = F.coalesce("kind", F.lit("message"))
    opens = (kind == "message").cast("int")
    # Kinds in the order in which they apply at the same place in the log.
    rank = F.when(kind == "message", 0).when(kind.isin("edit", "regenerate"), 1).otherwise(2)
    log = events.select("conv_id", "turn", "seq", rank.alias("rank"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), opens.alias("opens"))
    order = Window.partitionBy("conv_id", "turn").orderBy("seq", "rank", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    log = log.select(
        "*", F.sum("opens").over(order).alias("message"), F.sum((F.col("rank") < 2).cast("int")).over(order).alias("version"), F.count("*").over(order).alias("at")
    )
    parts = log.groupBy("conv_id", "turn", "message").agg(
        F.min("seq").alias("seq"), F.sort_array(F.collect_list(F.struct("at", "version", "role", "text"))).alias("parts")
    )
    last = F.element_at("parts", -1)["version"]
    text = F.array_join(F.transform(F.filter("parts", lambda p: p["version"] == last), lambda p: p["text"]), "")
    role = F.coalesce(F.get(F.filter(F.transform("parts", lambda p: p["role"]), lambda r: r != ""), F.lit(0)), F.lit(""))
    return parts.select("conv_id", "turn", "message", "seq", role.alias("role"), text.alias("text"))


def formatted(messages: DataFrame, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """Render each conversation: ``conv_id``, ``segments``, ``formatted``.

    ``formatted`` is the whole training text. ``segments`` cuts it into (``text``, ``loss``): the
    loss mask covers the texts of roles in ``learned`` and no markers. Turns are in order of
    ``turn``, then ``seq``; rows with a null conversation id form one conversation.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    head = segment(F.concat(F.lit(START), escaped(F.col("role")), F.lit(MIDDLE)), F.lit(False))
    turn = F.array(head, segment(escaped(F.col("text")), F.col("role").isin(*learned)), segment(F.lit(END), F.lit(False)))
    turns = messages.select("conv_id", F.struct("turn", "seq", "message", "role", "text", turn.alias("segments")).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: t["segments"]))
    return whole.select("conv_id", segments.alias("segments")).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def turns_text(text: Column) -> Column:
    """Read a formatted text back: role, line break, text, line break for each turn."""
    for marker, plain in ((START, ""), (MIDDLE, "\n"), (END, "\n")):
        text = F.replace(text, F.lit(marker), F.lit(plain))
    return unescaped(text)


def turn_count(text: Column) -> Column:
    """Number of turns of a formatted text."""
    without = F.replace(text, F.lit(START), F.lit(""))
    return ((F.length(text) - F.length(without)) / len(START)).cast("long")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
