import gzip
import random
import re
from datetime import date, datetime

import numpy as np

from arbora.llm import toxicity
from arbora.llm.archives import read_archives, salvage, write_archives
from arbora.llm.personal_data import mask_personal_data, pattern_spans, personal_spans, train_tagger
from arbora.llm.quotations import link_replies
from arbora.llm.secret_findings import candidates, scan_secrets


def test_personal_data_is_found_and_masked(spark):
    # Made-up addresses and numbers.
    texts = ["write to jo.b@mail.example.com or 10.0.0.255 now", "call +1 (017) 555-7713", "card 4111 1111 1111 1111.", "999.1.1.1 x@y", None, ""]
    kinds = [[s.kind for s in pattern_spans(t or "")] for t in texts]
    assert kinds == [[0, 1], [3], [2], [], [], []]
    tagger = train_tagger([(t, pattern_spans(t)) for t in texts[:4]], each=40)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_spans(docs, tagger).collect():
        assert set(row.base) <= set(row.spans)
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[0] == "write to <email> or <ip> now" and masked[4] is None and masked[5] == ""


def test_toxicity_tolerates_inserted_characters():
    # Made-up sentences; the insult is a mild stand-in.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("aeinorst", k=rng.randrange(3, 9)))
    sentence = lambda extra: " ".join([*(word() for _ in range(20)), extra, *(word() for _ in range(20))])
    texts = [sentence("blockhead") for _ in range(60)] + [sentence(word()) for _ in range(240)]
    machine = toxicity.train(texts, np.arange(300) < 60)
    bad = machine.chances([sentence(x) for x in ("blockhead", "block-head", "blockxhead", "BLOCKHEADS")])
    good = machine.chances([sentence(word()) for _ in range(100)] + [""])
    assert (bad >= toxicity.THRESHOLD).all() and (good < toxicity.THRESHOLD).mean() > 0.95


def record(name: str, body: bytes) -> bytes:
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def test_damaged_archives_are_salvaged():
    plain = [record(f"r{i}", b"x" * i) for i in range(4)]
    packed = [gzip.compress(r) for r in plain]
    # Deliberately corrupted archives: a record cut short, stray bytes, a broken member.
    for data in (plain[0] + plain[1][:-9] + plain[2] + b"junk" + plain[3], packed[0] + packed[1][:30] + b"??" + packed[2] + packed[3]):
        parts = list(salvage(data))
        names = [p["record_id"] for p in parts if p["valid"]]
        assert names[0] == "r0" and names[-1] == "r3" and not all(p["valid"] for p in parts)
        assert sum(p["length"] for p in parts) == len(data)


def test_damaged_members_keep_their_other_records():
    rng = random.Random(6)
    plain = [record(f"r{i}", rng.randbytes(3000)) for i in range(60)]
    whole = gzip.compress(b"".join(plain))
    names = lambda data: [p["record_id"] for p in salvage(data) if p["valid"]]
    assert names(whole) == [f"r{i}" for i in range(60)]
    # Deliberately corrupted archives: a member cut off, one with a broken end, one that holds a broken record.
    cut = names(whole[: len(whole) // 2])
    assert 25 <= len(cut) < 31 and cut == [f"r{i}" for i in range(len(cut))]
    after = gzip.compress(record("after", b"x"))
    assert names(whole[:-8] + b"\0" * 8 + after) == [f"r{i}" for i in range(60)] + ["after"]
    assert names(whole[: len(whole) // 2] + after) == [*cut, "after"]
    inner = list(salvage(gzip.compress(plain[0] + plain[1][:-9] + plain[2])))
    assert [p.get("record_id") for p in inner] == ["r0", None, "r2"] and not inner[1]["valid"]


def test_secrets_need_no_digit_and_no_length(spark):
    # Made-up credentials.
    texts = {
        'api_key = "QwErTyUiOpAsDfGhJkLzXcVbNmQwErTyUiOpAsDf"': "QwErTyUiOpAsDfGhJkLzXcVbNmQwErTyUiOpAsDf",
        'password = "plover"': "plover",
        "DB_PASSWORD=p@ss!w": "p@ss!w",
        '{"token": "abc", "size": 3}': "abc",
        "the password is xyzzy": "xyzzy",
        "nothing to see here": None,
    }
    files = spark.createDataFrame([(i, "a/b.txt", f"some text\n{t}\nmore text") for i, t in enumerate(texts)], "doc_id long, path string, text string")
    found = [(r.doc_id, r.value) for r in candidates(files).collect()]
    assert sorted(found) == [(i, v) for i, v in enumerate(texts.values()) if v]


def test_pages_survive_an_archive(spark, scratch):
    rows = [(3, "http://a/ b", "same"), (1, None, "same"), (2, "u", None), (4, "u", "WARC/1.1\r\n\r\n" * 3), (5, "u", "é" * 70000)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/a")
    found = {r.record_id: r for r in read_archives(spark, f"{scratch}/a").collect()}
    assert all(r.valid for r in found.values()) and len(found) == 5
    assert found["urn:page:3"].refers_to == "urn:page:1" and found["urn:page:3"].payload_bytes == 4
    assert found["urn:page:5"].payload.decode() == "é" * 70000 and found["urn:page:2"].payload_bytes == 0


def test_replies_are_linked_by_their_quotes(spark):
    # Made-up mail.
    rows = [
        ("t", 1, "First words.\nMore."),
        ("t", 2, "An answer.\n\n> First   words.\n> More."),
        ("t", 3, "Deeper.\n\n> An answer.\n>\n> > First words.\n> > More."),
        ("t", 4, "Unrelated\n> never written"),
        ("u", 1, "> First words.\n> More."),
        ("u", 2, None),
        (None, 1, "No thread."),
    ]
    found = {(r.thread, r.sent): r for r in link_replies(spark.createDataFrame(rows, "thread string, sent long, text string")).collect()}
    assert len(found) == 7 and found[None, 1].text == "No thread."
    assert [found["t", n].answers for n in (1, 2, 3, 4)] == [None, 1, 2, None]
    assert (found["t", 3].opening, found["t", 3].depth, found["t", 3].text) == (1, 2, "Deeper.")
    assert found["t", 4].unknown_quotes == 1 and found["u", 1].answers is None and found["u", 2].text == ""


def test_every_message_is_returned(spark):
    # Made-up mail: two messages share their time, one row is repeated, some lack thread or time.
    rows = [("t", 1, "One."), ("t", 1, "Other."), ("t", 2, "Reply.\n\n> One."), ("t", 2, "Reply.\n\n> One."), ("t", None, "Undated."), (None, None, None)]
    found = link_replies(spark.createDataFrame(rows, "thread string, sent long, text string")).collect()
    assert sorted(r.text for r in found) == ["", "One.", "Other.", "Reply.", "Reply.", "Undated."]
    assert [(r.opening, r.answers, r.depth) for r in found if r.text == "Reply."] == [(1, 1, 1)] * 2
    assert [(r.opening, r.depth) for r in found if r.text == "Undated."] == [(None, 0)]


def test_trimmed_and_interleaved_quotes_are_found(spark):
    # Made-up mail.
    rows = [
        ("t", 1, "Hello,\nthe first line\nthe second line\nthe third line. And a last sentence."),
        ("t", 2, "Hello,\nsomething else"),
        ("t", 3, "> the first line\n> the second line\nYes.\n> the third line. And a last sentence.\nNo."),
        ("t", 4, "Sure.\n\n> And a last sentence."),
        ("t", 5, "Really?\n\n> Hello,\n> something else\n> [...]"),
    ]
    found = {r.sent: r for r in link_replies(spark.createDataFrame(rows, "thread string, sent long, text string")).collect()}
    assert [found[n].answers for n in range(1, 6)] == [None, None, 1, 1, 2]
    assert (found[3].quotes, found[3].unknown_quotes, found[3].text) == (2, 0, "Yes.\n\nNo.")


def test_long_chains_lead_back_to_their_opening(spark):
    # Made-up mail: each message quotes the one before; the thirteenth starts a new chain.
    rows = [("t", n, f"Message {n}." + (f"\n\n> Message {n - 1}." if n not in (1, 13) else "")) for n in range(1, 31)]
    found = link_replies(spark.createDataFrame(rows, "thread string, sent long, text string")).collect()
    assert {(r.sent, r.opening, r.depth) for r in found} == {(n, 1 if n < 13 else 13, n - (1 if n < 13 else 13)) for n in range(1, 31)}
    assert not link_replies(spark.createDataFrame([], "thread string, sent long, text string")).collect()


def test_messages_may_carry_timestamps(spark):
    # Made-up mail; the reply quotes two messages, of which the later one is answered.
    texts = ["First.", "Second.", "Both?\n\n> First.\n\nHm.\n\n> Second."]
    for kind, moment in (("timestamp", datetime), ("timestamp_ntz", datetime), ("date", date)):
        rows = [("t", moment(2024, 3, day + 1), text) for day, text in enumerate(texts)]
        found = link_replies(spark.createDataFrame(rows, f"thread string, sent {kind}, text string")).collect()
        assert {r.sent: r.answers for r in found} == {rows[0][1]: None, rows[1][1]: None, rows[2][1]: rows[1][1]}


def test_secrets_with_few_labels(spark):
    # Made-up credentials.
    schema, known = "doc_id long, path string, text string", "doc_id long, value string, secret boolean"
    files = spark.createDataFrame([(1, None, 'password = "plover"'), (2, "a.txt", "token=xyzzy1"), (3, "b", None)], schema)
    scores = lambda files, labels: sorted((r.value, r.score, r.is_secret) for r in scan_secrets(files, spark.createDataFrame(labels, known)).collect())
    assert scores(files.limit(0), []) == []
    assert scores(files, []) == [("plover", None, None), ("xyzzy1", None, None)]
    assert scores(files, [(1, "plover", True)]) == [("plover", 1.0, True), ("xyzzy1", 1.0, True)]
    assert scores(files, [(1, "plover", False)]) == [("plover", 0.0, False), ("xyzzy1", 0.0, False)]


def test_toxicity_with_few_labels(spark):
    # Made-up sentences.
    docs = spark.createDataFrame([(1, "some words here"), (2, "other words"), (3, None)], "doc_id long, text string")
    for rows, labels, low, high in ((docs.limit(0), [], 0, 0.01), (docs, [(1, 0), (2, 0)], 0, 0.01), (docs, [(1, 1), (2, 1)], 0.99, 1)):
        machine = toxicity.fit_toxicity(rows, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(low <= x <= high for x in machine.chances(["some words", "", "idle"]))
