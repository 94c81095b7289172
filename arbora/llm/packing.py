"""Packing of tokenised documents into fixed-length sequences by
shortest-pack-first over the histogram of lengths (Krell et al. 2021).

Only the histogram, which has at most one entry per length, comes to the
driver. It is packed as counts of patterns, longest lengths first; each piece
then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbora.llm.frames import documents, saved, spare, tokenizer_file
from arbora.llm.tokens import text_tokenizer

CAPACITY = 4096
END_ID = 2
ROWS_PER_SHARD = 50_000

Patterns = list[tuple[int, dict[int, int]]]


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    key: str = "doc_id",
    text: str = "text",
    *,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    rest_first: bool = False,
) -> DataFrame:
    """Ids of every text followed by ``end_id``, cut every ``capacity`` ids; with
    ``rest_first`` the first piece, not the last, is the shorter one.

    One row per piece: the key, ``piece`` (from 0), ``start``, ``length``, ``ids``
    (little-endian and unsigned, of 16 bits each, or 32 where the vocabulary needs
    them), ``ids_crc32`` (of 32-bit ids) and ``doc_tokens``. A null or empty text is
    a piece of one id.
    """
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = text_tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for name, body in zip(batch["piece_key"], batch["body"], strict=True):
                ids = np.append(tokenizer.ids(body), tokenizer.id_type(end_id))
                first = (len(ids) - 1) % capacity + 1 if rest_first else capacity
                ends = range(first, len(ids) + capacity, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    part = ids[start:end]
                    crc = zlib.crc32(part.astype("<u4").tobytes())
                    rows.append((name, piece, start, len(part), part.tobytes(), crc, len(ids)))
            frame = pd.DataFrame(rows, columns=["piece_key", "piece", "start", "length", "ids", "ids_crc32", "doc_tokens"])
            frame["piece_key"] = frame["piece_key"].astype(batch["piece_key"].dtype)
            yield frame

    pieces = docs.select(F.col(key).alias("piece_key"), F.col(text).alias("body")).mapInPandas(
        cut, f"piece_key {kind}, piece int, start long, length long, ids binary, ids_crc32 long, doc_tokens long"
    )
    return pieces.withColumnRenamed("piece_key", key)


def pack_histogram(counts: dict[int, int], capacity: int = CAPACITY) -> Patterns:
    """Patterns (how many sequences, {length: how often in each}) that hold
    ``counts[length]`` pieces of every length.

    Lengths are placed longest first, always into the packs with the most
    room. Where none has room, as many packs are opened as full packs of this
    length would take.
    """
    packs: dict[int, Patterns] = defaultdict(list)  # by the room left
    packs[capacity] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r, held in packs.items() if held), default=0)
            if room >= length:
                number, pattern = packs[room].pop()
                if number > left:
                    packs[room].append((number - left, pattern))
                    number = left
            else:
                room, pattern = capacity, {}
                number = -(-left // (capacity // length))
            packs[room - length].append((number, pattern | {length: pattern.get(length, 0) + 1}))
            left -= number
    return [pack for held in packs.values() for pack in held]


def pattern_places(patterns: Patterns) -> list[tuple[int, int, int, int, int, int]]:
    """For each length in each pattern: (length, first rank, rank after the
    last, first sequence, times in a sequence, offset of the first)."""
    places, ranks, sequence = [], defaultdict(int), 0
    for number, pattern in patterns:
        offset = 0
        for length, times in pattern.items():
            first = ranks[length]
            ranks[length] += number * times
            places.append((length, first, ranks[length], sequence, times, offset))
            offset += length * times
        sequence += number
    return places


def pack(
    pieces: DataFrame,
    length: str = "length",
    *,
    order: Sequence[str | Column] = (),
    capacity: int = CAPACITY,
    solve: Callable[[dict[int, int], int], Patterns] = pack_histogram,
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most
    ``capacity`` tokens, filled without gaps from offset 0. ``solve`` finds the
    patterns of lengths.

    Pieces of one length take their places by ``order``, by default by all
    columns; it should tell different rows apart. ``length`` must lie between 1 and
    ``capacity``. Rows may repeat: each is placed once. ``pieces`` is read more than once, so pass a saved table or a
    cheap plan. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    order = order or pieces.columns
    shard, rank, before = (spare(pieces, n) for n in ("shard", "rank", "before"))
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    if any(x is None or not 1 <= x <= capacity for x in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    places = spark.createDataFrame(
        pattern_places(solve(histogram, capacity)),
        "place_length long, first long, last long, sequence long, times long, place_offset long",
    )
    # Ranks are counted in shards of bounded size, so one frequent length is spread over tasks.
    shards = max(1, -(-sum(histogram.values()) // ROWS_PER_SHARD))
    rows = pieces.withColumn(shard, F.pmod(F.xxhash64(*order), F.lit(shards)))
    sizes = rows.groupBy(length, shard).count()
    earlier = Window.partitionBy(length).orderBy(shard).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(length, shard, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    order = Window.partitionBy(length, shard).orderBy(*order)
    ranked = rows.withColumn(rank, F.row_number().over(order) - 1).join(starts, [length, shard])
    nth = F.col(rank) + F.col(before)
    placed = ranked.join(
        F.broadcast(places),
        (F.col(length) == F.col("place_length")) & (nth >= F.col("first")) & (nth < F.col("last")),
    )
    inside = nth - F.col("first")
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    return placed.select(
        *kept,
        (F.col("sequence") + F.floor(inside / F.col("times"))).alias("sequence_id"),
        (F.col("place_offset") + F.col(length) * (inside % F.col("times"))).alias("offset"),
    )


def pack_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The training sequences: the ``ids`` of each piece of each document, with
    the sequence and the offset at which they stand."""
    pieces = saved(token_pieces(docs, tokenizer_path).drop("piece"))
    return pack(pieces, order=["doc_id", "start", "ids_crc32"])


def document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """In which 4,096-token sequence, and where in it, does each document lie?"""
    packed = pack_texts(documents(spark, folder), tokenizer_file("word_bpe_49k.json", tokenizers))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
