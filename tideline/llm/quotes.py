"""Conversations from messages that quote each other.

Replies in mail and forums repeat what they answer behind ``>`` marks.  The quoted passages
tell which message is answered, so threads can be put back together and the quotes
dropped.  Phrases such as "Thanks." stand in many messages; what a message quotes itself
tells these apart, and of equals the latest before the reply counts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.scratch import stored

_MARKS = re.compile(r"[ \t]*(?:>[ \t]*)*")
# Messages are dealt by id into this many runs, so that no phrase's messages are sorted in one task.
CHUNKS = 256


def _levels(text: str) -> tuple[str, dict[int, list[str]]]:
    """The text without quotes, and the passages of each quote level.

    Passages are paragraphs in lower case with single spaces; empty lines and lines of
    other levels end them."""
    own, levels, last = [], defaultdict(list), None
    for line in re.split(r"\r\n?|\n", text):
        marks = _MARKS.match(line)[0]
        level, content = marks.count(">"), line[len(marks):]
        if level == 0:
            own.append(content)
        words = " ".join(content.lower().split())
        if words and level == last:
            levels[level][-1] += " " + words
        elif words:
            levels[level].append(words)
        last = level if words else None
    return "\n".join(own).strip(" \t\n\r\f\v"), levels


def _key(passage: str, below: str = "") -> bytes:
    """Digest of a passage, alone or with all that is quoted one level below it."""
    return blake2b((f"{passage}\n\n{below}" if below else passage).encode(), digest_size=16).digest()


def _described(text: str | None) -> dict:
    own, levels = _levels(text or "")
    whole = defaultdict(str, {level: "\n".join(passages) for level, passages in levels.items()})

    def parts(level: int) -> set[bytes]:
        below = whole[level + 1]
        return {_key(p, b) for p in {*levels.get(level, ()), whole[level]} for b in {"", below} if p or b}

    return {
        "text": own,
        "passages": [{"level": level, "key": _key(p), "length": len(p)} for level in levels for p in levels[level]],
        "whole": list({_key(whole[0], b) for b in {"", whole[1]} if whole[0] or b}), "parts": list(parts(0)),
        "answered": _key(whole[1], whole[2]) if levels.keys() & {1, 2} else None,
        # Above a quote may be that of a message without text.
        "quoted": [{"level": level, "key": key} for level in sorted({*levels, *(n - 1 for n in levels)}) if level > 0
                   for key in parts(level)]}


_PASSAGES = "array<struct<level: int, key: binary, length: int>>"
_FIELDS = {
    "text": pa.string(),
    "passages": pa.list_(pa.struct({"level": pa.int32(), "key": pa.binary(), "length": pa.int32()})),
    "whole": pa.list_(pa.binary()), "parts": pa.list_(pa.binary()), "answered": pa.binary(),
    "quoted": pa.list_(pa.struct({"level": pa.int32(), "key": pa.binary()}))}


def _parser(cuts: list) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("message_id")
            rows = [_described(text) for text in batch.column("text").to_pylist()]
            chunks = np.searchsorted(np.array(cuts), ids.to_numpy(zero_copy_only=False)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(chunks), *(pa.array([row[name] for row in rows], kind) for name, kind in _FIELDS.items())],
                ["message_id", "chunk", *_FIELDS])

    return parse


def _latest_origins(quotes: DataFrame, known: DataFrame) -> DataFrame:
    """``quotes(key, chunk, message_id, level)`` with ``origin``, the latest earlier message of
    ``known(key, chunk, message_id)`` with the same key; quotes without one are left out.

    Each chunk of a key is sorted by itself and takes over the last message of the
    chunks before it, so there is one row per quote whatever the number of messages."""
    rows = quotes.select("key", "chunk", "message_id", "level", F.lit(None).alias("source")).union(
        known.select("key", "chunk", "message_id", F.lit(None), "message_id"))
    # A message's quotes come before itself.
    sent = Window.partitionBy("key", "chunk").orderBy("message_id", F.col("source").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("key", "chunk").agg(F.max("source").alias("end")).select(
        "key", "chunk", F.max("end").over(earlier).alias("before"))
    return rows.withColumn("near", F.max("source").over(sent)).where("source is null").join(
        ends, ["key", "chunk"]).select(
        "message_id", "level", F.coalesce("near", "before").alias("origin")).where("origin is not null")


def _explained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How much of a message's quoted text its possible origin holds at the same depth."""
    for batch in batches:
        lengths = []
        for level, ours, theirs in zip(*(batch.column(c).to_pylist() for c in ("level", "passages", "origin_passages"))):
            held = {(p["level"] + level, p["key"]) for p in theirs}
            lengths.append(sum(p["length"] for p in ours if (p["level"], p["key"]) in held))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("message_id", "level", "origin")), pa.array(lengths, pa.int64())],
            ["message_id", "level", "origin", "length"])


def _parents(parsed: DataFrame, kind: str) -> DataFrame:
    """``message_id`` and ``parent_id`` of all messages whose quotes have an origin."""
    answered = parsed.where("answered is not null").select(
        F.col("answered").alias("key"), "chunk", "message_id", F.lit(1).alias("level"))
    whole = stored(_latest_origins(answered, parsed.select(F.explode("whole").alias("key"), "chunk", "message_id")).select(
        "message_id", F.col("origin").alias("parent_id")), "answers")
    # Messages that quote in part, or more than one message.
    quotes = stored(parsed.where("size(quoted) > 0").join(whole, "message_id", "left_anti").select(
        "chunk", "message_id", F.inline("quoted")), "quotes")
    parts = parsed.select(F.explode("parts").alias("key"), "chunk", "message_id").join(
        quotes.select("key").distinct(), "key", "left_semi")
    possible = _latest_origins(quotes, parts).distinct()
    passages = parsed.select("message_id", "passages")
    best = possible.join(passages, "message_id").join(passages.select(
        F.col("message_id").alias("origin"), F.col("passages").alias("origin_passages")), "origin").mapInArrow(
        _explained, f"message_id {kind}, level int, origin {kind}, length long").groupBy("message_id").agg(
        F.max_by("origin", F.struct("length", -F.col("level"), "origin")).alias("parent_id"))
    return whole.union(best)


def linked_replies(messages: DataFrame) -> DataFrame:
    """Threads of ``messages(message_id, text)``, whose numeric ids ascend in the order of sending.

    Returns one row per message: ``thread_id`` (the first message's id), ``message_id``,
    ``parent_id`` (the message it answers, or null), ``depth`` (links to the start) and
    ``text`` without quotes.  Ordering a thread by ``depth`` and ``message_id`` gives its
    conversation.

    A message answers the latest earlier one whose text and quotes are what it quotes.
    If there is none, the latest earlier messages with each passage of any quote level are
    compared, and the one that holds most of the quoted text counts; so an answer to an
    unknown message is linked to the nearest known one above it.  Quotes of unknown messages
    are dropped as well; a null text is an empty message.  Repeated rows are one message."""
    messages = messages.where("message_id is not null")
    kind = messages.schema["message_id"].dataType.simpleString()
    cuts = messages.agg(F.percentile_approx("message_id", [i / CHUNKS for i in range(1, CHUNKS)])).first()[0] or []
    parsed = stored(messages.groupBy("message_id").agg(F.max("text").alias("text")).mapInArrow(
        _parser(cuts), f"message_id {kind}, chunk int, text string, passages {_PASSAGES}, whole array<binary>, "
        "parts array<binary>, answered binary, quoted array<struct<level: int, key: binary>>"), "messages")
    parents = _parents(parsed, kind)
    # Each round doubles the distance to the known ancestor until all are at their roots.
    up = stored(parsed.select("message_id").join(parents, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("ancestor"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth")), "ancestors")
    while True:
        above = up.where("depth > 0").select(F.col("message_id").alias("at"), F.col("ancestor").alias("next"),
                                             F.col("depth").alias("more"))
        joined = up.join(above, F.col("ancestor") == F.col("at"), "left")
        if joined.where("more is not null").isEmpty():
            break
        up = stored(joined.select("message_id", "parent_id", F.coalesce("next", "ancestor").alias("ancestor"),
                                  (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "ancestors")
    return up.join(parsed.select("message_id", "text"), "message_id").select(
        F.col("ancestor").alias("thread_id"), "message_id", "parent_id", "depth", "text")
