"""DataFrame helpers that the corpus jobs share."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def spare(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def shared_folder(spark: SparkSession, name: str) -> str:
    """An unused folder path for what the job ``name`` writes, under the folder
    that ``spark.checkpoint.dir`` names. A session without one (a local run)
    gets a temporary folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="arbora-"))
    return f"{context.getCheckpointDir().rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a
    lost executor costs no recomputation."""
    shared_folder(df.sparkSession, "")
    return df.checkpoint()


def mark_members(df: DataFrame, key: Column, members: DataFrame, name: str, *, bits: int = 26) -> DataFrame:
    """Add the boolean column ``name``: true for every row whose ``key`` (a long)
    is in the one column of ``members``, and for a few others.

    The members are folded into a table of ``2**bits`` bits (8 MiB by default,
    however many there are), which is broadcast. A row with its bit unset is
    certainly no member; the rows left over are for an exact step to settle. As
    members outgrow the table it sorts out fewer rows, and results stay right.
    """
    slot = F.pmod(key, F.lit(1 << bits)) + 1
    block, flags, at = spare(df, "block"), spare(df, "flags"), spare(df, "at")
    member = F.pmod(F.col(members.columns[0]), F.lit(1 << bits)) + 1
    table = (
        members.select(member.alias("slot"))
        .where("slot is not null")
        .groupBy(F.bitmap_bucket_number("slot").alias(block))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias(flags))
    )
    marked = df.withColumns({block: F.bitmap_bucket_number(slot), at: F.bitmap_bit_position(slot)}).join(
        F.broadcast(table), block, "left"
    )
    byte = F.conv(F.hex(F.substring(F.col(flags), (F.col(at) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.expr(f"cast(pow(2, `{at}` % 8) as int)")
    return marked.withColumn(name, F.coalesce(byte.bitwiseAND(bit) > 0, F.lit(False))).select(*df.columns, name)


def mark_repeated(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Add the boolean column ``name``: true for every row whose ``key`` (a long;
    null never repeats) occurs in another row too, and for a few others."""
    twice = df.select(key.alias("key")).where("key is not null").groupBy("key").count().where("count > 1")
    return mark_members(df, key, twice.select("key"), name)


def without(df: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """``df`` without the rows whose ``key`` is in the one column of ``gone``.
    Only rows that may be gone are shuffled."""
    maybe = spare(df, "maybe")
    gone = gone.toDF(key)
    marked = mark_members(df, F.xxhash64(key), gone.select(F.xxhash64(key)), maybe)
    stays = marked.where(~F.col(maybe))
    return stays.unionByName(marked.where(maybe).join(gone, key, "left_anti")).select(*df.columns)


def connected(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (two columns of one ordered type) as
    (node, component): the smallest node reachable. Nodes that are their own
    component's smallest are left out.

    Alternates large-star and small-star steps (Kiveris et al. 2014), each a
    pre-aggregated minimum and a join, until the links no longer change; the
    number of rounds grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node != low").distinct())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select("node", F.col("low").alias("component"))
        seen = state
        ends = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = ends.groupBy("node").agg(F.least("node", F.min("low")).alias("lowest"))
        large = ends.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        lowest = large.groupBy("node").agg(F.min("low").alias("lowest"))
        small = large.join(lowest, "node").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        stars = saved(small.where("node != low").unionByName(lowest.withColumnRenamed("lowest", "low")).distinct())


def text_sample(rows: DataFrame, limit: int, hashes: DataFrame | None = None) -> list[str]:
    """At most ``limit`` different texts of the one column of ``rows``, chosen by
    a hash. Only hashes are sorted; copies of a text count once. With ``hashes``
    (one column of ``xxhash64`` values), only texts that have one are chosen."""
    texts = rows.toDF("text").where("text is not null").withColumn("hash", F.xxhash64("text"))
    hashes = texts.select("hash") if hashes is None else hashes.toDF("hash")
    chosen = [r["hash"] for r in hashes.distinct().orderBy("hash").limit(limit).collect()]
    found = texts.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("text").alias("text"))
    return [r["text"] for r in sorted(found.collect())]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
