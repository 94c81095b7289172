import itertools
import random

import duckdb
import numpy as np
import pandas as pd

from arbora.llm.exact_copies import DOCUMENT_COPIES_SQL, copy_groups, document_copies, drop_copies
from arbora.llm import near_copies as near
from arbora.llm.near_copies import drop_near_copies, near_copies

COLUMNS = "doc_id long, text string, lang string, digest string"


def odd_docs(spark):
    """Nulls, repeats, ties and a column named like an internal one."""
    texts = [None, "", "a b c", "a b c", "x" * 5000, "x" * 5000, "x" * 4999 + "y", " ", "a b c "]
    rows = [(i, t, None, "d") for i, t in enumerate(texts)] + [(3, "a b c", "en", None), (None, "alone", None, None)]
    return spark.createDataFrame(rows, COLUMNS)


def test_copies_match_reference_sql(spark, sf001):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    assert sorted(map(tuple, document_copies(spark, sf001).collect())) == sorted(con.sql(DOCUMENT_COPIES_SQL).fetchall())


def test_copies_of_odd_rows(spark):
    docs = odd_docs(spark)
    found = {(r.doc_id, r.text): (r.keep_id, r.group_size, r.kept) for r in copy_groups(docs).collect()}
    assert copy_groups(docs).count() == docs.count()
    assert found[(0, None)] == (1, 2, False) and found[(1, "")] == (1, 2, True)
    assert found[(2, "a b c")] == (3, 3, False) and found[(3, "a b c")] == (3, 3, True)
    assert found[(4, "x" * 5000)] == (5, 2, False) and found[(6, "x" * 4999 + "y")] == (6, 1, True)
    assert found[(None, "alone")] == (None, 1, True)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "3", "5", "6", "7", "8", "None"]
    assert drop_copies(docs.limit(0)).count() == 0


def brute_components(rows, words, percent):
    """Every pair compared, then links followed to the smallest id."""
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    low = {i: i for i in sets}
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while any(low[a] != low[b] for a, b in links):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {i: (len(sets[i]), low[i]) for i in sets}


def test_near_copies_match_every_pair_compared(spark):
    rng = random.Random(3)
    texts = [None, "", "one", "One", "one two", " \n"]
    for size in (4, 9, 20, 60, 200, 700):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(14):
            # Made-up edits that leave similarities around the thresholds.
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.03, 0.06]) else "new" for w in base]
            texts.append(" ".join(copy[rng.randrange(3) :]))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for words, percent in ((3, 90), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, words=words, percent=percent).collect()}
        assert found == brute_components(rows, words, percent)


def test_one_near_copy_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text, "en"), (2, text + " more", "en"), (2, "another text", None), (3, None, None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    assert sorted(str(r.text)[:7] for r in drop_near_copies(docs).collect()) == ["None", "another", "no id", "w0 w1 w"]


def test_a_common_passage_joins_no_families(spark, monkeypatch):
    rng = random.Random(12)
    passage = [f"p{i}" for i in range(80)]
    texts = [" ".join(passage + [f"w{rng.randrange(10**6)}" for _ in range(160)]) for _ in range(300)]
    texts += [t + " end" for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes, verified = [], near._verified

    def watched(source, members, words, percent):
        sizes.extend(r["count"] for r in members.groupBy("component").count().collect())
        return verified(source, members, words, percent)

    monkeypatch.setattr(near, "_verified", watched)
    expected = {i: i - 300 if i >= 300 else i for i in range(320)}
    assert {r.doc_id: r.component_id for r in near_copies(docs).collect()} == expected
    assert sizes and max(sizes) == 2


def test_candidates_of_a_crowded_key_are_all_connected(monkeypatch):
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**63, 100, dtype=np.uint64)) for _ in range(30)]
    rows = pd.DataFrame({"key": [1] * 4 + [2] * 20 + [3] * 6, "node": range(30)})
    rows["size"], rows["sketch"] = [len(s) for s in sets], [near.sketch(s) for s in sets]
    monkeypatch.setattr(near, "GROUP_SETS", 8)
    assert pd.concat(near.candidate_links(iter([rows]), 80)).empty  # all at hand: told apart by their sketches
    for size in (1, 3, 7):
        batches = [rows.iloc[i : i + size] for i in range(0, 30, size)]
        links = pd.concat(near.candidate_links(iter(batches), 80))
        assert set(links.node) == set(range(4, 24)) and set(links.hub) == {4}


def test_candidates_are_linked_through_others():
    numbers = np.random.default_rng(4).integers(0, 2**63, 400, dtype=np.uint64)
    sets = [numbers[0:100], numbers[300:400], numbers[8:108], numbers[16:116], numbers[24:124]]
    sketches = near.aligned([near.sketch(s) for s in sets])
    assert near.maybe_linked(np.full(5, 100), sketches, 80).tolist() == [0, 1, 0, 0, 0]
    assert near.maybe_linked(np.full(2, 100), sketches[[0, 4]], 80).tolist() == [0, 1]


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for size in (1, 500, 520, 3000, 40_000):
        numbers = rng.integers(0, 2**63, size + size // 5 + 1, dtype=np.uint64)
        near_set, other = numbers[size // 10 :], rng.integers(0, 2**63, size, dtype=np.uint64)
        differing = lambda a, b: int(np.bitwise_count(np.bitwise_xor(*near.aligned([near.sketch(a), near.sketch(b)]))).sum())
        assert differing(numbers[:size], near_set) <= size // 10 + len(numbers) - size
        assert size in (1, 40_000) or differing(numbers[:size], other) > 0.22 * size


def test_index_holds_copies_once(spark):
    # Made-up sets: 40 copies of one set, a set that shares a key with it, and one alone.
    sets = [(1, 3, b"s", [10, 11, 12])] * 40 + [(2, 3, b"t", [12, 13, 14]), (3, 2, b"u", [20, 21])]
    found = near.shared_keys(spark.createDataFrame(sets, "node long, size long, sketch binary, keys array<long>"))
    assert sorted((r.key, r.node, r.size, bytes(r.sketch)) for r in found.collect()) == [(12, 1, 3, b"s"), (12, 2, 3, b"t")]
