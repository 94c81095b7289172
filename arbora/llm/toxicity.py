"""Toxicity by a support vector machine over a gapped-subsequence string kernel
(Lodhi et al. 2002) with Nystroem landmarks.

The kernel of two words sums, over all runs of four letters with at most one
letter between them left out, how often both hold them. It tolerates inserted
and changed letters and unseen endings. The machine is trained on the words of
labelled sentences: of a toxic text only the words that look worst are taken as
toxic, and the choice is repeated with the trained machine.

A decision is linear in the subsequences, so landmarks and weights fold into
one weight for each of them. Scoring a text is then a few table lookups per
letter, and a text is as toxic as its worst word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.llm.frames import documents, saved, text_sample
from arbora.llm.words import slices

LETTERS = 32
GAPS = ((1, 2, 3), (2, 3, 4), (1, 3, 4), (1, 2, 4))  # places of the later letters
GAP_WEIGHT = 0.5
LANDMARKS = 256
ROUNDS = 3
THRESHOLD = 0.3
TRAINING_TEXTS = 1_500  # of each label


def _letters() -> np.ndarray:
    """Class of every code point: 0 separates words, 1-26 are the letters a-z of
    either case, 27-31 the letters of the rest of Unicode, 255 is skipped."""
    table = np.full(0x110000, 255, np.uint8)
    table[[ord(c) for c in " \t\n\v\f\r"]] = 0
    for first in "aA":
        table[ord(first) : ord(first) + 26] = np.arange(1, 27)
    table[0xC0:] = 27 + np.arange(0xC0, 0x110000) % 5
    table[0x2000:0x3000] = 255
    return table


CLASSES = _letters()


def word_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter classes of all words, each between separators; where each word
    starts; and which text it is from. Other characters inside words are
    skipped, so that they hide nothing."""
    points = np.frombuffer("".join(" " + t for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    letters = CLASSES[points]
    real = letters != 255
    letters, text = letters[real], text[real]
    # One separator between words: it ends one and starts the next.
    real = np.concatenate(([True], (letters[1:] != 0) | (letters[:-1] != 0) | (text[1:] != text[:-1])))
    letters, text = letters[real], text[real]
    starts = np.flatnonzero(letters == 0)
    return letters, starts, text[starts]


def subsequences(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: the subsequence that starts at each letter, as a
    number, whether it stays inside one word, and its weight."""
    padded = np.concatenate((letters, np.zeros(5, np.uint8))).astype(np.int32)
    size = len(letters)
    ahead = [padded[k : k + size] for k in range(5)]
    for gap in GAPS:
        number = ahead[0]
        inside = np.ones(size, bool)
        for k in range(1, gap[-1]):
            inside &= ahead[k] != 0
        for k in gap:
            number = number * LETTERS + ahead[k]
        yield number, inside, 1.0 if gap == GAPS[0] else GAP_WEIGHT


class Machine(NamedTuple):
    weights: np.ndarray  # of each subsequence
    bias: float
    slope: float  # of the logistic curve that turns margins into chances
    middle: float

    def word_margins(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = np.zeros(len(letters), np.float32)
        for number, inside, weight in subsequences(letters):
            total += np.where(inside, self.weights[number] * np.float32(weight), 0)
        sizes = np.diff(np.append(starts, len(letters)))
        return np.add.reduceat(total, starts) / np.sqrt(np.maximum(sizes, 4)) + self.bias

    def margins(self, texts: list[str]) -> np.ndarray:
        """The margin of each text's worst word."""
        worst = np.full(len(texts), -9.0)
        for part in slices(texts):
            letters, starts, text = word_letters(texts[part])
            np.maximum.at(worst[part], text, self.word_margins(letters, starts))
        return worst

    def chances(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.margins(texts) - self.middle), -30, 30)))


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse subsequence counts of the words: word, subsequence, weight."""
    letters, starts, word = word_letters(words)
    owner = np.repeat(word, np.diff(np.append(starts, len(letters))))
    sizes = np.bincount(owner, minlength=len(words))
    parts = []
    for number, inside, weight in subsequences(letters):
        own = owner[inside].astype(np.int32)
        parts.append((own, number[inside], (weight / np.sqrt(np.maximum(sizes[own], 4))).astype(np.float32)))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _kernel(features: tuple[np.ndarray, ...], count: int, held: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each word with each landmark. ``landmarks`` has a row of weights
    for each subsequence in ``held`` (sorted); no other one counts."""
    out = np.zeros((count, landmarks.shape[1]), np.float32)
    row = np.full(LETTERS**4, -1, np.int32)
    row[held] = np.arange(len(held))
    shared = row[features[1]] >= 0
    word, number, value = (x[shared] for x in features)
    order = np.argsort(word, kind="stable")
    word, number, value = word[order], row[number[order]], value[order]
    for at in range(0, len(word), 20_000):
        part = slice(at, at + 20_000)
        products = landmarks[number[part]] * value[part, None]
        first = np.flatnonzero(np.concatenate(([True], word[part][1:] != word[part][:-1])))
        out[word[part][first]] += np.add.reduceat(products, first, axis=0)
    return out


def _svm(rows: np.ndarray, signs: np.ndarray, share: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss, by
    accelerated gradient steps."""
    x = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2 + 1e-4)
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - signs * (x @ ahead))
        new = ahead - rate * (1e-4 * ahead - 2 * x.T @ (share * slack * signs))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


def train(texts: list[str], toxic: np.ndarray, seed: int = 7) -> Machine:
    """Fit the machine to labelled texts (``toxic`` is boolean).

    Where one label is missing, or one label's texts have no word to learn from,
    nothing tells the labels apart. Every text then gets a score near 0, or near
    1 if all texts are toxic."""
    rng = np.random.default_rng(seed)
    held = [sorted({w for w in re.split(r"\s+", t) if 3 <= len(w) <= 40}) for t in texts]
    if len({bool(label) for label, ws in zip(toxic, held, strict=True) if ws}) < 2:
        return Machine(np.zeros(LETTERS**4, np.float32), 0.0, 1.0, -40.0 if len(toxic) and toxic.all() else 40.0)
    words = sorted({w for ws in held for w in ws})
    place = {w: i for i, w in enumerate(words)}
    pairs = np.array([(d, place[w]) for d, ws in enumerate(held) for w in ws])
    features = _features(words)
    owner, number = features[:2]

    # First guess: how much likelier each subsequence is in toxic texts.
    bounds = np.searchsorted(owner[order := np.argsort(owner, kind="stable")], [np.arange(len(words)), np.arange(1, len(words) + 1)])
    number = number[order]
    seen = np.zeros((2, LETTERS**4), np.float32)
    for d, ws in enumerate(held):
        if ws:
            own = [number[bounds[0][i] : bounds[1][i]] for i in (place[w] for w in ws)]
            seen[int(toxic[d]), np.unique(np.concatenate(own))] += 1
    odds = np.log((seen[1] + 0.5) / (toxic.sum() + 1)) - np.log((seen[0] + 0.5) / ((~toxic).sum() + 1))
    total = np.bincount(owner, odds[features[1]] * features[2], len(words))
    # A clean word is about as frequent in clean texts; a few texts may be labelled wrongly.
    of_toxic = toxic[pairs[:, 0]]
    bad_share = np.bincount(pairs[of_toxic, 1], minlength=len(words)) / toxic.sum()
    good_share = np.bincount(pairs[~of_toxic, 1], minlength=len(words)) / (~toxic).sum()
    clean = good_share > 0.1 * bad_share
    margins = np.where(clean, total - np.ptp(total), total)

    machine = None
    for _ in range(ROUNDS):
        # The worst word of each toxic text, against words of clean texts, the worst-looking ones first.
        worst = pd.DataFrame({"text": pairs[:, 0], "word": pairs[:, 1], "margin": margins[pairs[:, 1]]})
        worst = worst[toxic[worst["text"]]].sort_values("margin").groupby("text").last()
        bad = np.unique(worst["word"])
        bad = bad[~clean[bad]]
        good = np.flatnonzero(clean)
        hard = good[np.argsort(-margins[good])[:4_000]]
        good = np.union1d(hard, rng.choice(good, min(len(good), 12_000), replace=False))
        chosen = np.concatenate([rng.permutation(bad)[: LANDMARKS // 2], rng.permutation(hard)[: LANDMARKS // 2]])
        own = _features([words[i] for i in chosen])
        subsequence, row = np.unique(own[1], return_inverse=True)
        landmarks = np.zeros((len(subsequence), len(chosen)), np.float32)
        np.add.at(landmarks, (row, own[0]), own[2])
        values, vectors = np.linalg.eigh(_kernel(own, len(chosen), subsequence, landmarks).astype(float))
        real = values > 1e-4 * values[-1]
        whiten = vectors[:, real] / np.sqrt(values[real])
        sample = np.concatenate([bad, good])
        rows = _kernel(_features([words[i] for i in sample]), len(sample), subsequence, landmarks) @ whiten
        signs = np.where(np.arange(len(sample)) < len(bad), 1.0, -1.0)
        share = np.where(signs > 0, 0.5 / max(1, len(bad)), 0.5 / len(good))
        found = _svm(rows, signs, share)
        weights = np.zeros(LETTERS**4, np.float32)
        weights[subsequence] = landmarks @ (whiten @ found[:-1])
        machine = Machine(weights, float(found[-1]), 1.0, 0.0)
        letters, starts, word = word_letters(words)
        margins = np.full(len(words), -9.0)
        np.maximum.at(margins, word, machine.word_margins(letters, starts))

    # A logistic curve through the margins of the training texts.
    margin = machine.margins(texts)
    slope, middle = 4.0, float((np.median(margin[toxic]) + np.quantile(margin[~toxic], 0.99)) / 2)
    return machine._replace(slope=slope, middle=middle)


def toxicity(text: Column, machine: Machine) -> Column:
    """The chance, from 0 to 1, that ``text`` is toxic. A null or empty text
    gets the lowest."""
    session = SparkSession.getActiveSession()
    shared = session.sparkContext.broadcast(tuple(machine))

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        return pd.Series(Machine(*shared.value).chances([t or "" for t in texts]), index=texts.index)

    return chance(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", *, limit: int = TRAINING_TEXTS
) -> Machine:
    """Train on at most ``limit`` texts of each label (1 and 0), chosen by a
    hash. ``labels`` has the labels by ``key``; rows without a label or text are
    left out. Texts are not joined with their labels, only hashes of them."""
    hashes = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    marked = saved(hashes.join(labels.select(F.col(key).alias("key"), F.col(label).alias("label")), "key"))
    toxic, clean = (
        text_sample(docs.select(text), limit, marked.where(F.col("label") == kind).select("hash")) for kind in (1, 0)
    )
    return train(toxic + clean, np.arange(len(toxic) + len(clean)) < len(toxic))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document toxic? A quarter of the documents, by a hash
    of their number, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = docs.withColumn("score", toxicity(F.col("text"), fit_toxicity(docs.where(~held_out), labels)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
