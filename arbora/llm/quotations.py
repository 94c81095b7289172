"""Threads of messages rebuilt from the passages they quote.

Lines are parsed into nested quote levels. Neighbouring lines of one level are
a passage, which is hashed with case, punctuation marks for quotes and white
space evened out, and joined to the message that first wrote it. Where nobody
wrote the whole passage, as in trimmed quotes, its lines and sentences are looked
up instead. The shallowest quote found tells which message is answered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from arbora.llm.frames import saved

MARKER = r"^(?:[ \t]*>)+[ \t]?"


def _hash(text: str) -> Column:
    return F.sha2(F.trim(F.regexp_replace(F.lower(text), r"[\s>]+", " ")), 256)


def _as_number(moment: Column, messages: DataFrame) -> Column:
    """``moment``, of the type of ``sent``, as a number that grows with time."""
    kind = messages.schema["sent"].dataType
    if isinstance(kind, TimestampType):
        return F.unix_micros(moment)
    if isinstance(kind, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), moment)
    return F.unix_date(moment) if isinstance(kind, DateType) else moment


def passages(messages: DataFrame) -> DataFrame:
    """The passages of each message (``message`` tells them apart): message,
    thread, sent, place (its first line), level (0: the message's own words),
    text and hash. Blank lines end a passage and belong to none."""
    own = ["message", "thread", "sent"]
    lines = messages.select(*own, F.posexplode(F.split("text", "\r?\n")).alias("line", "raw"))
    marker = F.regexp_extract("raw", MARKER, 0)
    lines = lines.select(
        *own,
        "line",
        (F.length(marker) - F.length(F.replace(marker, F.lit(">")))).alias("level"),
        F.regexp_replace("raw", MARKER, "").alias("words"),
    )
    message = Window.partitionBy("message").orderBy("line")
    blank = F.trim("words") == ""
    starts = (F.col("level") != F.lag("level", 1, -1).over(message)) | F.lag(blank, 1, True).over(message)
    lines = lines.withColumns({"starts": starts.cast("int"), "blank": blank})
    runs = lines.withColumn("run", F.sum("starts").over(message)).where("not blank")
    runs = runs.groupBy(*own, "run").agg(
        F.min("line").alias("place"),
        F.first("level").alias("level"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "words"))), lambda x: x["words"]), "\n").alias("text"),
    )
    return runs.select(*own, "place", "level", "text", _hash("text").alias("hash"))


def _split(parts: DataFrame) -> DataFrame:
    """The lines and the sentences of passages, each with its own hash."""
    sentences = F.split(F.replace("text", F.lit("\n"), F.lit(" ")), r"(?<=[.!?])\s+")
    pieces = F.explode(F.array_union(F.split("text", "\n"), sentences))
    pieces = parts.select("message", "thread", "sent", "place", "level", pieces.alias("text"))
    return pieces.where("trim(text) != ''").withColumn("hash", _hash("text"))


def _with_origin(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """``quoted`` with ``origin`` (sent, message): who wrote it first, if earlier."""
    first = written.where("thread is not null and sent is not null").groupBy("thread", "hash")
    first = first.agg(F.min(F.struct("sent", "message")).alias("first"))
    earlier = F.when(F.col("first.sent") < F.col("sent"), F.col("first"))
    return quoted.join(first, ["thread", "hash"], "left").withColumn("origin", earlier).drop("first")


def link_replies(messages: DataFrame) -> DataFrame:
    """Rebuild conversations from ``messages`` (thread, sent, text), where ``sent``
    is a number, a date or a timestamp.

    One row per row of ``messages``: thread, sent, ``answers`` (sent of the
    message it replies to, null for a first message or where no quote is found),
    ``opening`` (sent of the message its chain of replies leads back to),
    ``depth`` (replies from there), ``quotes`` (passages found elsewhere, whole
    or in part), ``unknown_quotes`` and ``text`` without quotes. Sorted by
    thread, opening, depth and sent, every reply comes after what it answers.

    Only earlier messages of the same thread can be answered. A passage that
    several wrote belongs to the first. Null or empty texts write and quote
    nothing. Messages without a thread or ``sent`` are openings of their own.
    """
    messages = messages.groupBy("thread", "sent", "text").agg(F.count(F.lit(1)).alias("copies"))
    whole = F.to_json(F.struct("thread", "sent", "text"), {"ignoreNullFields": "false"})
    messages = messages.withColumn("message", F.md5(whole))
    parts = saved(passages(messages))
    written = parts.where("level = 0")
    quoted = saved(_with_origin(parts.where("level > 0"), written))
    place = ["message", "level", "place"]
    trimmed = _with_origin(_split(quoted.where("origin is null")), _split(written))
    # Common lines have early origins, so the latest is the one that tells.
    trimmed = trimmed.groupBy(*place).agg(F.max("origin").alias("origin"))
    found = quoted.where("origin is not null").select(*place, "origin").unionByName(trimmed)
    links = found.groupBy("message").agg(
        # The shallowest level wins, then the latest origin.
        F.min(
            F.when(
                F.col("origin").isNotNull(),
                F.struct(
                    "level",
                    (-_as_number(F.col("origin.sent"), messages)).alias("latest"),
                    F.col("origin.message").alias("message"),
                    F.col("origin.sent").alias("sent"),
                ),
            )
        ).alias("nearest"),
        F.count("origin").alias("quotes"),
        F.count(F.when(F.col("origin").isNull(), 1)).alias("unknown_quotes"),
    )
    own = written.groupBy("message").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda x: x["text"]), "\n\n").alias("text")
    )
    none = F.lit(0).cast("long")
    replies = (
        messages.select("message", "thread", "sent", "copies")
        .join(links, "message", "left")
        .join(own, "message", "left")
        .select(
            "message",
            "thread",
            "sent",
            "copies",
            F.col("nearest.message").alias("answered"),
            F.col("nearest.sent").alias("answers"),
            F.coalesce("quotes", none).alias("quotes"),
            F.coalesce("unknown_quotes", none).alias("unknown_quotes"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
    )
    replies = saved(replies)
    rows = replies.join(_openings(replies), "message").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return rows.select("thread", "opening", "depth", "sent", "answers", "quotes", "unknown_quotes", "text").orderBy(
        "thread", "opening", "depth", "sent"
    )


def _openings(replies: DataFrame) -> DataFrame:
    """When the first message that each chain of replies leads to was sent
    (``opening``), and its distance. Each round doubles the steps taken, so the
    longest chain takes its logarithm; only messages that have not reached their
    opening take part."""
    steps = replies.select(
        "message",
        F.coalesce("answered", "message").alias("reached"),
        F.coalesce("answers", "sent").alias("opening"),
        F.col("answered").isNotNull().cast("long").alias("depth"),
        F.col("answered").isNull().alias("arrived"),
    )
    arrived, under_way = steps.where("arrived"), steps.where("not arrived")
    while not under_way.isEmpty():
        above = arrived.unionByName(under_way).select(
            F.col("message").alias("reached"), F.col("reached").alias("next"), "opening", F.col("depth").alias("more"), "arrived"
        )
        further = under_way.drop("arrived", "opening").join(above, "reached")
        further = saved(
            further.select(
                "message", F.col("next").alias("reached"), "opening", (F.col("depth") + F.col("more")).alias("depth"), "arrived"
            )
        )
        arrived, under_way = arrived.unionByName(further.where("arrived")), further.where("not arrived")
    return arrived.select("message", "opening", "depth")
