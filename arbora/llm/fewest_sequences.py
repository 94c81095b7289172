"""Packing of tokenised documents into as few fixed-length sequences as possible.

The lengths' histogram, with at most one entry per length, is packed as a
configuration linear program: how often is each pattern of lengths used? Its
prices follow multiplicative weights, and a knapsack over the prices finds the best
pattern to complete a length with. The amounts are rounded down, and what is left is
packed best-fit. Pieces then find their places by their rank within a length.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from arbora.llm.frames import documents, saved, tokenizer_file
from arbora.llm.packing import Patterns, pack, token_pieces

CAPACITY = 1024
END_ID = 2
RATE = 3.0  # how strongly a length that is behind gains in price
STEP = 0.1  # share of a length that is packed before prices are set anew
LENGTHS_A_STEP = 128
SPARE_ROOMS = (0, 8, None)


def best_fillings(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every room from 0 to ``len(prices) - 1``: the greatest total price of
    lengths that fit (each as often as wanted), and one length of such a filling,
    or 0 where a room of one less is filled as well."""
    best = np.zeros(len(prices))
    last = np.zeros(len(prices), np.int64)
    for room in range(1, len(prices)):
        totals = prices[1 : room + 1] + best[room - 1 :: -1]
        at = int(totals.argmax())
        if totals[at] > best[room - 1]:
            best[room], last[room] = totals[at], at + 1
        else:
            best[room] = best[room - 1]
    return best, last


def completed(length: int, last: np.ndarray) -> Counter[int]:
    """The pattern of ``length`` and the best filling of the room beside it."""
    pattern = Counter([length])
    room = len(last) - 1 - length
    while room:
        if last[room]:
            pattern[int(last[room])] += 1
        room -= int(last[room]) or 1
    return pattern


def fractional_patterns(counts: dict[int, int], capacity: int) -> dict[tuple[tuple[int, int], ...], float]:
    """Amounts of patterns (length, times) that together hold exactly ``counts``.

    Lengths are packed evenly: at each step those of which the greatest share is
    left get patterns, and a length costs the more, the more of it is left."""
    lengths = np.array(sorted(counts))
    need = np.array([counts[x] for x in lengths.tolist()], float)
    at = {x: i for i, x in enumerate(lengths.tolist())}
    left = need.copy()
    amounts: dict[tuple[tuple[int, int], ...], float] = defaultdict(float)
    while (live := left > 1e-9 * need).any():
        share = left / need
        prices = np.zeros(capacity + 1)
        prices[lengths] = np.where(live, lengths * np.exp(RATE * (share - share.max())), 0)
        _, last = best_fillings(prices)
        floor = left - 2 * STEP * need
        for i in np.lexsort((-lengths, -share))[:LENGTHS_A_STEP].tolist():
            pattern = completed(int(lengths[i]), last)
            room = (left[at[x]] - max(0.0, floor[at[x]] + STEP * need[i] * (at[x] == i)) for x in pattern)
            amount = min(r / times for r, times in zip(room, pattern.values(), strict=True))
            if live[i] and amount > 0:
                for x, times in pattern.items():
                    left[at[x]] -= amount * times
                amounts[tuple(sorted(pattern.items()))] += amount
    return amounts


def best_fit(counts: dict[int, int], capacity: int) -> Patterns:
    """Place lengths longest first, each into the fullest packs that have room."""
    packs: dict[int, Patterns] = defaultdict(list)  # by the room left
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, held in packs.items() if held and r >= length), default=None)
            if room is None:
                room, pattern, number = capacity, {}, -(-left // (capacity // length))
            else:
                number, pattern = packs[room].pop()
                if number > left:
                    packs[room].append((number - left, pattern))
                    number = left
            packs[room - length].append((number, pattern | {length: pattern.get(length, 0) + 1}))
            left -= number
    return [pack for held in packs.values() for pack in held]


def fewest_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> Patterns:
    """Patterns (how many sequences, {length: how often in each}) that hold
    ``counts[length]`` pieces of every length, in few sequences.

    The fractional amounts are rounded down three times: only those of full
    patterns, of nearly full ones, and all. The rounding with the fewest sequences wins."""
    amounts = fractional_patterns(counts, capacity)
    roundings = []
    for spare_room in SPARE_ROOMS:
        rounded, left = [], Counter(counts)
        for pattern, amount in amounts.items():
            number = int(amount + 1e-6)
            room = capacity - sum(x * times for x, times in pattern)
            if number and (spare_room is None or room <= spare_room):
                rounded.append((number, dict(pattern)))
                left.subtract({x: number * times for x, times in pattern})
        roundings.append(rounded + best_fit(+left, capacity))
    return min(roundings, key=lambda patterns: sum(number for number, _ in patterns))


def pack_fewest(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The ``ids`` of each piece of each document, with the sequence and the
    offset at which they stand, in as few sequences of 1,024 tokens as possible.

    Only longer documents are cut, into whole sequences but for the first piece.
    A null or empty text is a piece of one id; repeated rows are packed each."""
    pieces = saved(token_pieces(docs, tokenizer_path, capacity=CAPACITY, end_id=END_ID, rest_first=True))
    return pack(pieces, order=["doc_id", "start", "ids_crc32"], capacity=CAPACITY, solve=fewest_patterns)


def fewest_document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """In which of as few 1,024-token sequences as possible does each piece of each document lie?"""
    packed = pack_fewest(documents(spark, folder), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
