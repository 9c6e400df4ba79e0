"""Training texts from event logs of conversations.

A log holds what happened to each message: it is opened, text is streamed to it, an edit
replaces it, a regeneration starts it anew.  Events are folded into final messages, which a
template then turns into one text per conversation, with the parts to train on marked.  All
of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"
#: Strings that chat models take for control marks.  Inside texts a backslash splits them.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROL:
        escaped = F.replace(escaped, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return escaped


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, place, role, text`` of events ``conv_id, message_id, seq, kind, role, text``.

    Kinds: ``delta`` adds its text; ``message``, ``edit`` and ``regenerate`` replace all text
    so far by their own, null being empty.  ``place`` is the first ``seq`` of the message; its
    role is the first one given.  Messages are folded apart from each other, so a long
    conversation is spread over tasks until its text is put together.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message_id").agg(F.array_sort(F.collect_list(event)).alias("log"))
    last_start = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i).otherwise(0)))
    final = F.slice(F.col("log.text"), last_start + 1, F.size("log"))
    role = F.element_at(F.filter("log.role", lambda r: r.isNotNull()), 1)
    return log.select("conv_id", F.col("log")[0]["seq"].alias("place"),
                      F.when(F.exists("log.role", lambda r: r.isNotNull()), role).otherwise("").alias("role"),
                      F.array_join(final, "").alias("text"))


def format_conversations(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, segments`` for an event log (see ``fold_events``).

    ``segments`` are the pieces of ``formatted`` in order, as ``text, trained``: loss is taken
    on the trained ones, which are the texts of ``trained_role``.  Texts keep every character;
    control strings in them are escaped.  Null conversation ids form one conversation; missing
    roles and texts are empty; events that tie in ``seq`` come by kind, role and text; other
    columns are ignored; an empty log gives no rows.
    """
    message = F.struct("place", "role", "text")
    turns = fold_events(events).groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("turns"))

    def rendered(turn: Column) -> Column:
        head = F.concat(F.lit(START), escape(turn["role"]), F.lit(TEXT))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("trained")),
                       F.struct(escape(turn["text"]).alias("text"), (turn["role"] == trained_role).alias("trained")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("trained")))
    segments = turns.select("conv_id", F.flatten(F.transform("turns", rendered)).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_back(formatted: Column) -> Column:
    """The turns ``role, text`` of a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda turn: turn != "")

    def parsed(turn: Column) -> Column:
        parts = F.split(F.substring(turn, F.lit(len(START) + 1), F.length(turn)), r"<\|text\|>", 2)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))
    return F.transform(turns, parsed)


def conversation_digests(events: DataFrame) -> DataFrame:
    """Turns, trained text and length of every formatted conversation, read back from it."""
    done = format_conversations(events).withColumn("turns", read_back(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: s["text"]), ""))
    return (done.withColumn("loss", trained)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
