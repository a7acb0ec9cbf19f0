"""Chat logs folded into final messages and rendered for training.

A log holds events: pieces of a message as they were streamed, edits, and restarts of an answer.
Events are grouped by message and sorted by sequence; what the last edit or restart left is the
final text. Messages are rendered one by one, so a conversation of any length is never held whole.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
END = "<|end|>\n"


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): final messages from a log of events.

    ``events`` has conv_id, message (anything that sorts; the order within the conversation), seq,
    kind, role and text. ``delta`` adds its text to the message, ``edit`` replaces the text so far
    and ``regenerate`` drops it and starts again with its own. The role is the last one given.
    Events that are equal in all fields count once; null texts are empty.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_set(event)).alias("log"))
    starts = F.filter(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i)), lambda i: i.isNotNull())
    start = F.coalesce(F.array_max(starts), F.lit(0))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return (log.withColumn("start", start)
            .select("conv_id", "message", F.try_element_at(roles, F.lit(-1)).alias("role"),
                    F.array_join(F.transform(F.slice("log", F.col("start") + 1, F.size("log")), lambda e: e["text"]), "").alias("text")))


def escape(text: Column) -> Column:
    """Text in which no marker of the template can occur; ``unescape`` gives it back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, message, segment, loss_start, loss_chars): each message in the training template.

    The segments of a conversation, joined in order of ``message``, are its formatted text. The loss
    mask covers ``loss_chars`` characters from ``loss_start`` (from 0) in a segment: the text of
    assistant messages. A null role is empty.
    """
    head = F.concat(F.lit("<|"), escape(F.coalesce("role", F.lit(""))), F.lit("|>\n"))
    body = escape(F.coalesce("text", F.lit("")))
    return messages.select("conv_id", "message", F.concat(head, body, F.lit(END)).alias("segment"), F.length(head).alias("loss_start"),
                           F.when(F.col("role") == TRAINED_ROLE, F.length(body)).otherwise(0).alias("loss_chars"))


def read_back(segments: DataFrame) -> DataFrame:
    """(conv_id, message, role, text, trained, chars) parsed from rendered segments."""
    head = F.regexp_extract("segment", r"^<\|((?:[^\\|]|\\.)*+)\|>\n", 1)
    start = F.length(head) + 6
    text = lambda at, size: unescape(F.substring(F.col("segment"), at, size))
    return segments.select("conv_id", "message", unescape(head).alias("role"),
                           text(start, F.length("segment") - start + 1 - len(END)).alias("text"),
                           text(F.col("loss_start") + 1, F.col("loss_chars")).alias("trained"),
                           F.length("segment").cast("long").alias("chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: turns and their digest, the trained characters and their digest, total length.

    Turns are hashed as they stream past in order, so a very long conversation needs no memory.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digests(batches):
        now, out = None, []
        for batch in batches:
            for conv, role, text, trained, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now[0] != conv:
                    if now:
                        out.append(now)
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(trained)
                now[4].update(trained.encode())
                now[5] += chars
            if len(out) >= 10_000:
                yield table(out)
                out = []
        if now:
            yield table([*out, now])

    def table(rows):
        plain = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*plain), types)], names)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.select("conv_id", "role", "text", "trained", "chars").mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
