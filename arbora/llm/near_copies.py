"""Near copies by an exact Jaccard join of word shingles, after the
universe-partition method of Deng et al. (2015).

Two sets of similar size that meet the threshold differ in at most ``H``
shingles. The universe of shingle hashes is cut into segments, more of them
than ``H``, so two such sets agree on some segment's subset (pigeonhole).
Every set therefore indexes its subset of each segment. For some sizes it is
cheaper to use about half as many, larger segments and to allow one difference
in each, by indexing every subset with one shingle left out as well; the
cheaper way is chosen for each band of sizes.

Sets that share an index key are candidates. A common passage alone can give many
texts a key, so candidates are first compared by short sketches, which never part
similar sets. Those that stay together form families, which are compared
exactly, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.llm.frames import connected, documents, mark_members, mark_repeated, saved, spare, without
from arbora.llm.words import SHIFT, WordHashes, ascii_words, mix, slices, windows

BLOCK_SHINGLES = 1_000_000
ATTEMPTS = 8
SKETCH_BITS = (512, 16_384)  # of the shortest and the longest sketches
GROUP_SETS = 50_000  # sets of one key whose sketches are held at once


class Scheme(NamedTuple):
    """How sets of one band of sizes, and the next, are indexed."""

    band: int
    segments: int
    radius: int  # differences allowed in a segment: 0 or 1
    slack: int  # differences that segments may lose for being (nearly) empty


def _tail(mean: float, most: int) -> float:
    """Chance that a Poisson count exceeds ``most``."""
    term = total = math.exp(-mean)
    for k in range(1, most + 1):
        term *= mean / k
        total += term
    return 1 - total


@cache
def bands(percent: int, size: int) -> tuple[int, ...]:
    """Lower bounds of the bands up to ``size``: sets of sizes n <= m can reach
    ``percent`` only when m lies in n's band or the next."""
    bounds = [1]
    while bounds[-1] <= size:
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent)))
    return tuple(bounds)


@cache
def scheme(band: int, low: int, high: int, percent: int) -> Scheme | None:
    """The cheaper of the two ways to index sets of ``low`` to ``high - 1``
    shingles; None where only equal sets can reach ``percent``.

    The cost weighs the keys a set writes against the chance that unrelated
    sets, of which 30 % of the shingles may be boilerplate, agree on a segment.
    """
    most = (high - 1) * (100 - percent) // percent
    if not most:
        return None
    choices = []
    for radius in (0, 1):
        slack = 0
        while True:
            segments = -(-(most + 1 + slack) // (radius + 1))
            width = low / segments
            weak = segments * math.exp(-width) * (1 + radius * width)
            if _tail(weak, slack // (radius + 1)) < 0.03 or slack > most + 8:
                break
            slack += 1
        keys = segments + radius * low
        choices.append((keys / 40 + segments * 0.3 ** (width - radius), radius, segments))
    _, radius, segments = min(choices)
    return Scheme(band, segments, radius, segments * (radius + 1) - most - 1)


def _segment_keys(hashes: np.ndarray, plan: Scheme, attempt: int) -> tuple[np.ndarray, bool]:
    """Keys of the subsets of one set, and whether it has more weak segments
    than the scheme has slack for."""
    values = np.sort(mix(hashes, attempt)) if attempt else hashes
    place = ((values >> np.uint64(32)) * np.uint64(plan.segments)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    sizes = np.diff(np.append(starts, len(values)))
    parts = mix(values, 99)
    sums = np.add.reduceat(parts, starts)
    salt = mix(place[starts], 1 + plan.band * ATTEMPTS + attempt)
    keys = [mix(sums + salt)]
    if plan.radius:
        left = np.repeat(sums + salt, sizes) - parts
        keys.append(mix(left[np.repeat(sizes > 1, sizes)]))
        weak = 2 * (plan.segments - int((sizes > 1).sum()))
    else:
        weak = plan.segments - len(starts)
    return np.concatenate(keys), weak > plan.slack


def index_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys such that two different sets that reach ``percent`` share one.
    ``hashes`` is sorted and without repeats.

    A set with many (nearly) empty segments is indexed again by another
    partition, as would be any set it could miss."""
    size = len(hashes)
    bounds = bands(percent, size)
    own = len(bounds) - 2
    found = []
    for band in (own, own - 1):
        plan = scheme(band, bounds[band], bands(percent, bounds[band])[band + 1], percent) if band >= 0 else None
        if plan is None:
            continue
        for attempt in range(ATTEMPTS):
            keys, weak = _segment_keys(hashes, plan, attempt)
            found.append(keys)
            if not weak:
                break
        else:
            found.append(mix(np.array([band], np.uint64), 77))
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None, words: int, table: WordHashes) -> np.ndarray:
    return np.unique(windows(table.of(ascii_words(text)), words))


def sketch(hashes: np.ndarray) -> bytes:
    """For each part of the universe, whether the set has an odd number of hashes in
    it. Sets that differ in d hashes differ in at most d bits. There are about as many
    parts as hashes, a power of two, so that unrelated sets differ in many."""
    least, most = SKETCH_BITS
    bits = min(most, max(least, 1 << (len(hashes) - 1).bit_length())) if len(hashes) else least
    parts = (mix(hashes, 7) >> SHIFT).astype(np.int64) % bits
    return np.packbits(np.bincount(parts, minlength=bits) & 1).tobytes()


def aligned(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, the longer ones folded to the shortest: the
    parts of a short sketch are unions of those of a long one."""
    size = min(map(len, sketches))
    folded = [np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, size // 8)) for s in sketches]
    return np.array(folded)


def maybe_linked(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """For each set the position of the first set that it may be linked to, if only
    through others, by its size and sketch (a row of 64-bit words)."""
    root, waiting = np.arange(len(sizes)), np.arange(len(sizes))
    while len(waiting) > 1:
        first, waiting = waiting[0], waiting[1:]
        reached = [first]
        while reached and len(waiting):
            x = reached.pop()
            total, differing = sizes[waiting] + sizes[x], np.bitwise_count(sketches[waiting] ^ sketches[x]).sum(axis=1)
            near = (100 + percent) * differing.astype(np.int64) <= (100 - percent) * total
            near &= 100 * np.minimum(sizes[waiting], sizes[x]) >= percent * np.maximum(sizes[waiting], sizes[x])
            root[waiting[near]] = first
            reached += waiting[near].tolist()
            waiting = waiting[~near]
    return root


def candidate_links(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Links (node, hub) that connect the sets of each key which may be similar. Rows
    (key, node, size, sketch) arrive by key. Where more than ``GROUP_SETS`` sets of a key
    would have to be kept over batches, all of them are connected; telling them apart
    is left to the exact step."""
    held, crowded, seen = None, None, set()

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, sizes = rows["node"].to_numpy(), rows["size"].to_numpy()
        sketches = rows["sketch"].to_numpy()
        keys = rows["key"].to_numpy()
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)).tolist()
        found = []
        for start, end in pairwise([*starts, len(keys)]):
            own, first = np.unique(nodes[start:end], return_index=True)
            group = hash(own.tobytes())
            if len(own) > 1 and group not in seen:  # copies share most of their keys
                seen.add(group)
                root = maybe_linked(sizes[start + first], aligned(sketches[start + first].tolist()), percent)
                apart = root != np.arange(len(root))
                found.append(np.column_stack((own[apart], own[root[apart]])))
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2), np.int64), columns=["node", "hub"])

    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if crowded is not None:
            more = rows["key"] == crowded[0]
            yield pd.DataFrame({"node": rows["node"][more], "hub": crowded[1]})
            rows = rows[~more]
        if rows.empty:
            continue
        crowded, last = None, rows["key"] == rows["key"].iloc[-1]
        yield links(rows[~last])
        held = rows[last]
        if len(held) > GROUP_SETS:
            crowded = held["key"].iloc[0], held["node"].iloc[0]
            yield pd.DataFrame({"node": held["node"], "hub": crowded[1]})
            held = None
        if len(seen) > GROUP_SETS:
            seen.clear()
    if held is not None:
        yield links(held)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of one set that stands for all it is linked to.

    Walks the links, comparing each set reached with the sets of similar size
    that are not reached yet, so the more are linked the fewer are compared."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    root = np.arange(len(sets))
    present = np.zeros(len(codes), bool)
    waiting, flat = np.arange(len(sets)), codes
    while len(waiting) > 1:
        first = waiting[0]
        reached, here = [first], np.arange(len(waiting)) == 0
        while True:
            if here.any():
                flat = flat[np.repeat(~here, sizes[waiting])]
                waiting = waiting[~here]
                width = sizes[waiting]
                starts = np.cumsum(width) - width
            if not reached or not len(waiting):
                break
            x = reached.pop()
            low = np.searchsorted(100 * width, percent * sizes[x])
            high = np.searchsorted(percent * width, 100 * sizes[x], "right")
            here = np.zeros(len(waiting), bool)
            if low < high:
                own = codes[ends[x] - sizes[x] : ends[x]]
                present[own] = True
                near = present[flat[starts[low] : starts[high - 1] + width[high - 1]]]
                present[own] = False
                common = np.add.reduceat(near, starts[low:high] - starts[low], dtype=np.int64)
                here[low:high] = 100 * common >= percent * (sizes[x] + width[low:high] - common)
            root[waiting[here]] = first
            reached += waiting[here].tolist()
    found = np.empty_like(root)
    found[order] = order[root]
    return found


def shared_keys(sets: DataFrame) -> DataFrame:
    """The index (key, node, size, sketch) of ``sets`` (node, size, sketch, keys), without
    most keys that only one set has. Copies have all keys in common, so of equal sets one
    is indexed. Counting sorts out both copies and keys before much is shuffled."""
    sets = mark_repeated(sets, F.col("node"), "copied")
    copies = sets.where("copied").groupBy("node").agg(*[F.first(c).alias(c) for c in ("size", "sketch", "keys")])
    sets = sets.where("not copied").drop("copied").unionByName(copies)
    held = sets.select("node", "size", "sketch", F.explode("keys").alias("key"))
    return mark_repeated(held, F.col("key"), "maybe").where("maybe").select("key", "node", "size", "sketch")


def near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", *, words: int = 5, percent: int = 80
) -> DataFrame:
    """For every row of ``docs``: ``key``, ``n_shingles`` and ``component_id``,
    the smallest key that links lead to.

    Two texts are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` / 100, A-Z lower-cased. A
    shorter text is one shingle; a text without words, or null, is linked with
    nothing. Repeated rows are answered each. Sets are told apart by a 64-bit
    hash.
    """
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("doc"), F.col(text).alias("body"))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordHashes()
        for batch in batches:
            texts = [t or "" for t in batch["body"]]
            for part in slices(texts):
                yield described(batch["doc"].iloc[part].reset_index(drop=True), texts[part], table)

    def described(docs: pd.Series, texts: list[str], table: WordHashes) -> pd.DataFrame:
        sets = [shingle_set(t, words, table) for t in texts]
        return pd.DataFrame({
            "doc": docs,
            "n_shingles": [len(s) for s in sets],
            "node": [int(mix(s, 5).sum(dtype=np.uint64).astype(np.int64)) for s in sets],
            "keys": [index_keys(s, percent).astype(np.int64) if len(s) else [] for s in sets],
            "sketch": [sketch(s) for s in sets],
        })

    rows = saved(source.mapInPandas(index, f"doc {kind}, n_shingles long, node long, keys array<long>, sketch binary"))
    worded = rows.where("n_shingles > 0")

    held = shared_keys(worded.select("node", F.col("n_shingles").alias("size"), "sketch", "keys"))
    pairs = held.repartition("key").sortWithinPartitions("key").mapInPandas(
        lambda batches: candidate_links(batches, percent), "node long, hub long"
    )
    families = connected(pairs)
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())

    sizes = worded.groupBy("node").agg(F.min("doc").alias("doc"), F.max("n_shingles").alias("size"))
    members = saved(families.join(sizes, "node"))
    links = _verified(source, members, words, percent)
    components = connected(links)

    classes = sizes.select("node", "doc").join(components, "node", "left")
    classes = classes.withColumn("component", F.coalesce("component", "node"))
    lowest = classes.groupBy("component").agg(F.min("doc").alias("component_id"))
    again = F.xxhash64("component").alias("twin")
    classes = classes.select("node", "component", again).join(
        lowest.select("component", "component_id", again), ["component", "twin"]
    )
    answers = worded.select("doc", "n_shingles", "node", F.xxhash64("node").alias("twin")).join(
        classes.select("node", "component_id", F.xxhash64("node").alias("twin")), ["node", "twin"]
    )
    wordless = rows.where("n_shingles = 0").select("doc", "n_shingles", F.col("doc").alias("component_id"))
    return answers.select("doc", "n_shingles", "component_id").unionByName(wordless).withColumnRenamed("doc", key)


def _verified(source: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (node, root) that connect all sets of a family which reach ``percent``.

    Small families share tasks. A large one is cut into blocks, and every two
    blocks of it meet in a task of their own."""
    totals = members.groupBy("component").agg(F.sum("size").alias("total"))
    totals = totals.withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int"))
    everything = totals.agg(F.sum("total")).first()[0] or 0
    bins = max(1, -(-4 * everything // BLOCK_SHINGLES))
    twin = F.xxhash64("component").alias("twin")
    placed = members.select("*", twin).join(totals.select("component", "blocks", twin), ["component", "twin"])
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    small = placed.where("blocks = 1").withColumns(
        {"a": F.pmod(F.xxhash64("component"), F.lit(bins)), "b": F.lit(-1), "c": F.lit(-1)}
    )
    large = placed.where("blocks > 1").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    large = large.withColumns({"a": F.col("component"), "b": F.least("block", "other"), "c": F.greatest("block", "other")})
    tasks = small.unionByName(large.drop("other")).select("node", "component", "a", "b", "c")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordHashes()
        for batch in batches:
            found = [shingle_set(t, words, table) for t in batch["body"]]
            yield pd.DataFrame({
                "node": [int(mix(s, 5).sum(dtype=np.uint64).astype(np.int64)) for s in found],
                "shingles": [s.astype(np.int64) for s in found],
            })

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, family in group.groupby("component"):
            nodes = family["node"].to_numpy()
            root = linked([np.asarray(s) for s in family["shingles"]], percent)
            apart = root != np.arange(len(root))
            out.append(pd.DataFrame({"node": nodes[apart], "root": nodes[root[apart]]}))
        return pd.concat(out)

    # One text stands for each set: that of its smallest key.
    chosen = mark_members(source, F.xxhash64("doc"), members.select(F.xxhash64("doc")), "maybe").where("maybe")
    texts = chosen.select("doc", "body").mapInPandas(sets, "node long, shingles array<long>")
    work = tasks.join(texts, "node").groupBy("a", "b", "c")
    return work.applyInPandas(compare, "node long, root long")


def drop_near_copies(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies. Rows are told apart
    by doc_id and text together, so a repeated doc_id does no harm."""
    row = spare(docs, "row")
    keyed = docs.withColumn(row, F.concat_ws(":", "doc_id", F.xxhash64("text")))
    groups = near_copies(keyed, row, words=words, percent=percent)
    gone = saved(groups.where(F.col(row) != F.col("component_id")).select(row))
    return without(keyed, row, gone).drop(row)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other (three-word shingles, 90 %)?"""
    return near_copies(documents(spark, folder), words=3, percent=90)
