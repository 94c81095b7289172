"""Personal data in texts: patterns for e-mail and IP addresses, card and phone
numbers, and a character tagger that adds spans the patterns miss.

Every kind holds a digit or an @, so the tagger reads each stretch of text
around those, in overlapping windows. The windows' scores are merged over the
stretch, each counting most at its centre, and decoded as one sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.llm.frames import documents, text_sample
from arbora.llm.sequence_tagger import WINDOW, Tagger, character_classes

KINDS = ("email", "ip", "card", "phone")
TRAINING_TEXTS = 3_000
WINDOWS_PER_KIND = 350
CONTEXT = 24
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
STRETCH = re.compile(r"[0-9@](?:[^0-9@]{0,24}[0-9@])*")
NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str, *, checked: bool = True) -> list[Span]:
    """Spans of the four patterns, by kind, then start. Without ``checked``
    card numbers need not pass the check-digit test."""
    found = [Span(0, *x) for x in _emails(text)]
    stretches = [m.span() for m in STRETCH.finditer(text)]
    for a, b in stretches:
        for m in IP.finditer(text, a, b):
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
                found.append(Span(1, *m.span()))
    for a, b in stretches:
        for m in CARD.finditer(text, a, b):
            digits = NOT_DIGITS.sub("", m[0])
            if 16 <= len(digits) <= 19 and (not checked or passes_luhn(digits)):
                found.append(Span(2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            found.append(Span(3, *m.span()))
    return found


def _variant(kind: int, value: str, rng: np.random.Generator) -> str:
    """``value`` with other digits, and at times written another way."""
    value = re.sub("[0-9]", lambda _: str(rng.integers(10)), value)
    if kind == 3 and rng.random() < 0.4:
        value = re.sub(r"^\+[0-9]+[ .-]*", "", value)
    if kind == 2 and rng.random() < 0.3:
        digits = NOT_DIGITS.sub("", value)
        value = rng.choice([" ", "-", "."]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return value


def _tags(text: str, spans: list[Span]) -> np.ndarray:
    tags = np.zeros(len(text), np.int8)
    for kind, start, end in spans:
        tags[start:end] = 2 * kind + 2
        tags[start] = 2 * kind + 1
    return tags


def train_tagger(labelled: list[tuple[str, list[Span]]], *, each: int = WINDOWS_PER_KIND, seed: int = 5) -> Tagger:
    """Train on texts with labelled spans: on windows around their digits and
    @ signs as they are, and on windows into which ``each`` variants of every
    kind's spans are written."""
    rng = np.random.default_rng(seed)
    chars, tags = [], []

    def add(text: str, spans: list[Span], at: int) -> None:
        start = max(0, min(at - int(rng.integers(WINDOW)), len(text) - WINDOW))
        part = text[start : start + WINDOW].ljust(WINDOW)
        chars.append(character_classes(part))
        tags.append(_tags(text, spans)[start : start + WINDOW])
        tags[-1] = np.pad(tags[-1], (0, WINDOW - len(tags[-1])))

    natural = [(t, s, m.start()) for t, s in labelled for m in STRETCH.finditer(t)]
    for i in rng.permutation(len(natural))[: 4 * each]:
        add(*natural[i])
    plain = [t for t, _ in labelled if t]
    for kind in range(len(KINDS)):
        values = [t[s.start : s.end] for t, spans in labelled for s in spans if s.kind == kind]
        for _ in range(each if values else 0):
            words = re.split(r"(\s+)", (text := plain[rng.integers(len(plain))])[: 4 * WINDOW] if plain else "")
            text = NOT_DIGITS.sub(lambda m: m[0].replace("@", ""), "".join(words[: 2 * int(rng.integers(1, 12))]))
            text = re.sub("[0-9]", "", text)
            value = _variant(kind, values[rng.integers(len(values))], rng)
            after = "".join(words[24:]).replace("@", "")
            after = re.sub("[0-9]", "", after)
            add(f"{text} {value} {after}", [Span(kind, len(text) + 1, len(text) + 1 + len(value))], len(text) + len(value) // 2)
    tagger = Tagger(2 * len(KINDS) + 1)
    return tagger.fit(np.stack(chars), np.stack(tags).astype(np.int64)) if chars else tagger


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    stretches, windows = [], []
    for i, text in enumerate(texts):
        for m in STRETCH.finditer(text):
            start, end = max(0, m.start() - CONTEXT), min(len(text), m.end() + CONTEXT)
            if stretches and stretches[-1][0] == i and stretches[-1][2] >= start:
                start = stretches.pop()[1]
            stretches.append((i, start, end))
    for n, (i, start, end) in enumerate(stretches):
        windows += [(n, at) for at in range(start, max(start + 1, end - WINDOW // 2), WINDOW // 2)]
    merged = [np.zeros((end - start, tagger.tags), np.float32) for _, start, end in stretches]
    weight = [np.zeros((len(m), 1), np.float32) for m in merged]
    centre = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]
    for k in range(0, len(windows), 1024):
        part = windows[k : k + 1024]
        chars = [character_classes(texts[stretches[n][0]][at : at + WINDOW].ljust(WINDOW)) for n, at in part]
        for (n, at), scores in zip(part, tagger.scores(np.stack(chars)), strict=True):
            own = slice(at - stretches[n][1], at - stretches[n][1] + WINDOW)
            size = len(merged[n][own])
            merged[n][own] += centre[:size] * scores[:size]
            weight[n][own] += centre[:size]
    found: list[list[Span]] = [[] for _ in texts]
    order = sorted(range(len(merged)), key=lambda n: len(merged[n]))
    while order:
        part = order[: max(1, 100_000 // len(merged[order[0]]))][:512]
        part = [n for n in part if len(merged[n]) <= 2 * len(merged[part[0]])]
        order = order[len(part) :]
        scores = np.full((len(part), len(merged[part[-1]]), tagger.tags), -1e4, np.float32)
        scores[:, :, 0] = 0
        for row, n in zip(scores, part, strict=True):
            row[: len(merged[n])] = merged[n] / weight[n]
        for n, tags in zip(part, tagger.decode(scores), strict=True):
            i, start, _ = stretches[n]
            # A span starts where the kind changes or a new begin tag comes.
            kind = (tags.astype(int) + 1) // 2
            edges = np.flatnonzero((np.diff(kind, prepend=0) != 0) | (tags % 2 == 1))
            for a, b in zip(edges, np.append(edges[1:], len(tags))):
                if kind[a]:
                    found[i].append(Span(int(kind[a]) - 1, start + int(a), start + int(b)))
    return found


def plausible(text: str, span: Span) -> bool:
    """Whether a tagged span is whole and could be of its kind."""
    value = text[span.start : span.end]
    digits = len(NOT_DIGITS.sub("", value))
    whole = not (text[span.start - 1 : span.start].isalnum() or text[span.end : span.end + 1].isalnum())
    letters = any(c.isalpha() for c in value)
    fits = (
        "@" in value[1:-1] and not any(c.isspace() for c in value),
        False,  # the pattern leaves no other way to write an address
        not letters and 13 <= digits <= 19 and passes_luhn(NOT_DIGITS.sub("", value)),
        not letters and 9 <= digits <= 13,
    )
    return whole and fits[span.kind] and value == value.strip()


def find_spans(texts: list[str | None], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and those with what the tagger adds
    where no pattern span lies, both by kind, then start."""
    bodies = [t or "" for t in texts]
    out = []
    for text, tagged in zip(bodies, tagged_spans(bodies, tagger), strict=True):
        base = pattern_spans(text)
        more = [s for s in tagged if plausible(text, s) and all(s.end <= b.start or s.start >= b.end for b in base)]
        out.append((base, sorted(base + more)))
    return out


def fit_tagger(docs: DataFrame, text: str = "text", *, limit: int = TRAINING_TEXTS) -> Tagger:
    """A tagger trained on at most ``limit`` texts with digits or @ signs, chosen
    by a hash, and labelled by the patterns. The check digit of card numbers is
    left to the test of each span found: it cannot be seen from the digits one
    by one, so the tagger learns from numbers with right and wrong ones."""
    sample = text_sample(docs.where(F.col(text).rlike("[0-9@]")).select(text), limit)
    return train_tagger([(t, pattern_spans(t, checked=False)) for t in sample])


def personal_spans(docs: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row ``key`` and two arrays of (kind, start, end): ``base`` from
    the patterns, and ``spans`` with the tagger's added. Positions count code
    points, the end is exclusive. A null text has none."""
    kind = docs.schema[key].dataType.simpleString()
    span = "array<struct<kind: string, start: int, end: int>>"
    shared = docs.sparkSession.sparkContext.broadcast((tagger.tags, tagger.weights))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Tagger(*shared.value)
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]
        for batch in batches:
            found = find_spans(batch["body"].tolist(), own)
            yield pd.DataFrame({
                "doc": batch["doc"], "base": [named(b) for b, _ in found], "spans": [named(s) for _, s in found],
            })

    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("body"))
    return rows.mapInPandas(search, f"doc {kind}, base {span}, spans {span}").withColumnRenamed("doc", key)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind
    in angle brackets, such as <email>. Null texts stay null."""
    tagger = fit_tagger(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast((tagger.tags, tagger.weights))

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for body, (_, spans) in zip(texts, find_spans(texts.tolist(), Tagger(*shared.value)), strict=True):
            parts, done = [], 0
            for kind, start, end in sorted(spans, key=lambda s: (s.start, -s.end)):
                if start >= done:
                    parts += [body[done:start], f"<{KINDS[kind]}>"]
                done = max(done, end)
            out.append("".join([*parts, body[done:]]) if parts else body)
        return pd.Series(out, index=texts.index, dtype=object)

    return docs.withColumn(text, masked(F.col(text)))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Which personal data does each document hold, and where?"""
    docs = documents(spark, folder)
    found = personal_spans(docs, fit_tagger(docs))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))
