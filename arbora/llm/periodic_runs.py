"""Periodic runs of words, such as a sentence or a menu repeated over and over,
found with a dictionary of basic factors.

For every power of two, each stretch of that many words gets a name, equal
stretches the same one. Where a stretch occurs again within once to twice its
length, the distance may be the period of a run. Close occurrences form
arithmetic progressions, of which only those members are tried that can start a
run or be reached from its start. Candidates are extended to their full length by
the names, and of equal stretches the smallest period counts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.llm.frames import documents
from arbora.llm.words import ascii_words, slices

SHORTEST = 12  # words of a run
COLUMNS = (
    "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"
)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``starts[i]`` to ``ends[i] - 1`` for all i in turn, and their i."""
    sizes = np.maximum(ends - starts, 0)
    owner = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


def factor_names(words: np.ndarray) -> list[np.ndarray]:
    """Names of the stretches of 1, 2, 4, ... words that start at each position,
    up to the longest length of which any stretch occurs twice. Stretches that occur
    once, or reach over the end, have a negative name of their own."""
    size = len(words)
    alone = -1 - np.arange(size)
    places, values, names = np.arange(size), words, []
    while len(places):
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        again = ~new | np.concatenate((~new[1:], [False]))
        level = alone.copy()
        level[places[order[again]]] = np.cumsum(new)[again]
        names.append(level)
        # Only a stretch whose two halves both occur elsewhere can do so itself.
        places = np.sort(places[order[again]])
        places = places[places + (1 << (len(names) - 1)) < size]
        right = level[places + (1 << (len(names) - 1))]
        places, right = places[right > 0], right[right > 0]
        values = level[places] * (size + 1) + right
    return names[:-1] if names and not (names[-1] > 0).any() else names


def _candidates(names: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods, from ``length`` to twice as much, that the occurrences
    of equal stretches of ``length`` words propose."""
    places = np.flatnonzero(names > 0)
    span = len(names) + 2 * length + 1
    keys = names[places] * span + places
    order = np.argsort(keys)
    keys, places = keys[order], places[order]
    gaps = np.diff(keys, append=keys[-1:] + span)
    low = np.searchsorted(keys, keys + length)
    high = np.searchsorted(keys, keys + 2 * length)
    # Inside a progression the word before is the one before the next member, so the
    # start can only be matched with the first member of a later progression.
    close = (2 * gaps <= length) & (places > 0)
    after = np.minimum(places + gaps, len(words)) - 1
    inside = close & (words[places - 1] == words[np.where(close, after, 0)])
    firsts = np.flatnonzero(np.concatenate(([True], 2 * gaps[:-1] > length)))
    found = []
    own = np.flatnonzero(~inside)
    other, owner = _ranges(low[own], high[own])
    found.append((places[own[owner]], places[other]))
    own = np.flatnonzero(inside)
    other, owner = _ranges(np.searchsorted(firsts, low[own]), np.searchsorted(firsts, high[own]))
    found.append((places[own[owner]], places[firsts[other]]))
    start, later = (np.concatenate(side) for side in zip(*found, strict=True))
    opens = (start == 0) | (words[start - 1] != words[later - 1])
    return start[opens], (later - start)[opens]


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs in a sequence of numbers of at least 0, as rows (start, length, period)
    by start, then period.

    A run is a stretch of at least ``shortest`` numbers and two periods that keeps
    its smallest period and cannot be extended."""
    names = factor_names(words)
    pairs = [_candidates(level, words, 1 << k) for k, level in enumerate(names)]
    if not pairs:
        return np.empty((0, 3), np.int64)
    start, period = (np.concatenate(side) for side in zip(*pairs, strict=True))
    # The words from ``start`` on and those a period later agree for ``same`` words.
    same = np.zeros(len(start), np.int64)
    for k in reversed(range(len(names))):
        later = start + period + same
        fits = later < len(words)
        agree = fits & (names[k][np.where(fits, later - period, 0)] == names[k][np.where(fits, later, 0)])
        same += agree.astype(np.int64) << k
    length = period + same
    runs = np.column_stack((start, length, period))[(length >= shortest) & (length >= 2 * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    repeated = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.concatenate(([True], ~repeated))] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _report(words: list[bytes], runs: np.ndarray) -> tuple:
    """The columns of one text, given its words and runs."""
    listed, kept, longest = b"", words, (None,) * 4
    if len(runs):
        start, length, period = min(runs.tolist(), key=lambda run: (-run[1], run[0], run[2]))
        longest = start, length, period, 1000 * length // period
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs.tolist()).encode()
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        kept = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
    return len(runs), *longest, hashlib.sha256(listed).hexdigest(), b" ".join(kept)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", *, collapsed: bool = False) -> DataFrame:
    """For every row of ``docs``: ``key``, the number of runs, the longest run (the
    first of equal ones) with its exponent in thousandths, and two SHA-256 sums: of
    all runs as ``start,length,period`` lines, and of the words left when every run
    keeps its first period only. ``collapsed`` adds those words as ``collapsed_text``.

    Words are parted by ASCII white space and numbered from 0. A null text has no
    words. Repeated rows are answered each; other columns are not read. Texts are
    searched together in slices of bounded size, a longer text on its own.
    """
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("doc"), F.col(text).alias("body"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = [t or "" for t in batch["body"]]
            for part in slices(bodies):
                texts = [ascii_words(t, lower=False) for t in bodies[part]]
                numbers: dict[bytes, int] = defaultdict()
                numbers.default_factory = numbers.__len__
                sizes = np.array([len(words) for words in texts])
                ends = np.cumsum(sizes + 1)  # a number that occurs once parts the texts
                joined = np.zeros(ends[-1], np.int64)
                for words, end in zip(texts, ends.tolist(), strict=True):
                    joined[end - 1 - len(words) : end - 1] = np.fromiter(
                        map(numbers.__getitem__, words), np.int64, len(words)
                    )
                joined[ends - 1] = len(numbers) + np.arange(len(ends))
                runs = find_runs(joined)
                cuts = np.searchsorted(runs[:, 0], ends)
                rows, first = [], 0
                for words, begin, cut in zip(texts, (ends - 1 - sizes).tolist(), cuts.tolist(), strict=True):
                    rows.append(_report(words, runs[first:cut] - [begin, 0, 0]))
                    first = cut
                frame = pd.DataFrame(rows, columns=[*(c.split()[0] for c in COLUMNS.split(", ")[:-1]), "left"])
                for name in ("start", "length", "period", "exponent_milli"):
                    frame[name] = frame[name].astype("Int64")
                frame["collapsed_sha256"] = [hashlib.sha256(x).hexdigest() for x in frame["left"]]
                if collapsed:
                    frame["collapsed_text"] = [x.decode() for x in frame["left"]]
                frame.insert(0, "doc", batch["doc"].iloc[part].reset_index(drop=True))
                yield frame.drop(columns="left")

    extra = ", collapsed_text string" if collapsed else ""
    return source.mapInPandas(search, f"doc {kind}, {COLUMNS}{extra}").withColumnRenamed("doc", key)


def document_periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat a stretch of words over and over, and what is left without the repeats?"""
    return periodic_runs(documents(spark, folder))
