import hashlib
import random

import numpy as np

from arbora.llm.periodic_runs import find_runs, periodic_runs

COLUMNS = "doc_id long, text string, body string, start string"


def brute_runs(words, shortest=12):
    """Every start with every period, extended word by word."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_every_period_tried():
    rng = random.Random(4)
    for letters in (1, 2, 2, 3, 5, 40):
        for _ in range(80):
            words = [rng.randrange(letters) for _ in range(rng.randrange(1, 40))]
            while rng.random() < 0.6 and len(words) < 120:
                words = (words * rng.randrange(2, 5))[rng.randrange(3) :] + [rng.randrange(letters)] * rng.randrange(3)
            expected = brute_runs(words)
            assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == expected
    # Made-up text in which many periods share their stretches.
    comb = ([0, 1] * 20 + [0]) * 3 + ([0, 1] * 9 + [0]) * 4
    assert [tuple(r) for r in find_runs(np.array(comb)).tolist()] == brute_runs(comb)


def test_long_loops_are_found_quickly():
    loop = np.tile(np.arange(7), 60_000)
    assert find_runs(loop).tolist() == [[0, 420_000, 7]]
    assert find_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]


def test_reports_of_odd_texts(spark):
    menu = "home news  about\tcontact "
    texts = [None, "", " \n", "one", menu * 5 + "end", menu * 5 + "end", "ha " * 11, "ha " * 12, "A a " * 12 + "b " * 24]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], COLUMNS)
    found = {r.doc_id: r for r in periodic_runs(docs, collapsed=True).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_runs(words)
        row, gone = found[i], {k for s, n, p in runs for k in range(s + p, s + n)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert row.n_runs == len(runs) and row.collapsed_text == left.decode()
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(left).hexdigest()
    assert found[4].collapsed_text == "home news about contact end"
    assert tuple(found[4])[2:6] == (0, 20, 4, 5000) and tuple(found[6])[2:6] == (None,) * 4
    assert tuple(found[8])[2:6] == (0, 24, 2, 12000)
    assert periodic_runs(docs.limit(0)).count() == 0
