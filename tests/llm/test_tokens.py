import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from arbora.llm.frames import tokenizer_file
from arbora.llm.fewest_sequences import best_fit, fewest_patterns, pack_fewest
from arbora.llm.packing import pack, pack_histogram, pack_texts, token_pieces
from arbora.llm.pieces import load_model, round_trip
from arbora.llm.tokens import text_tokenizer

ODD = [None, "", " ", "a  b\t\n c", "▁x ▁▁", "é漢😀 ́", "<|endoftext|> </s>", "long" * 5000, "word " * 9000, "ΑΣ Σ's 12"]


def texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choices("  aethinr\n\t▁.é漢'S1", k=rng.randrange(40))) for _ in range(300)]


def library_ids(path, text):
    """The library's own ids, names of special tokens being ordinary text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in text], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_quick_ids_equal_the_library(name):
    path = tokenizer_file(name)
    rng = random.Random(2)
    signs = " \n'stmdreveLL5²½ªºµ×÷¡¿ÖØÿŁɏΣİ\t\xa0\x85.,!\"_<|>\x00\x1cć"
    odd = ["".join(rng.choices(signs[: rng.choice([12, 45])], k=rng.randrange(40))) for _ in range(20_000)]
    odd += [*ODD, "It's 'Street' ab'S we'Re !'s 5's I'll", "two  spaces ", "Straße été", "a\n\nb\n c"]
    tokenizer = text_tokenizer(path)
    assert tokenizer.kind
    assert [tokenizer.ids(t).tolist() for t in odd] == library_ids(path, odd)


def test_pieces_equal_the_library(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    model = load_model(path)
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    found = {r.doc_id: (r.ids, r.decoded) for r in round_trip(docs, path).collect()}
    for i, text in enumerate(texts()):
        ids = model.encode(text or "")
        assert found[i] == (ids, model.decode(ids))


def test_packed_pieces_rebuild_every_text(spark):
    path = tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    found = pack(token_pieces(docs, path)).toPandas().sort_values(["doc_id", "start"])
    for i, ids in enumerate(library_ids(path, texts())):
        own = found[found.doc_id == i]
        assert b"".join(map(bytes, own.ids)) == b"".join(x.to_bytes(2, "little") for x in [*ids, 2])
    placed = found.sort_values(["sequence_id", "offset"])
    filled = placed.groupby("sequence_id").length
    assert (placed.offset == filled.cumsum() - placed.length).all() and filled.sum().max() <= 4096


def test_sequences_hold_the_ids_of_every_text(spark):
    path = tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "one text"), (1, "another text"), (2, "word " * 9000), (3, None)], "doc_id long, text string")
    sequences = {}
    for row in sorted(pack_texts(docs, path).collect(), key=lambda r: (r.sequence_id, r.offset)):
        held = sequences.setdefault(row.sequence_id, [])
        assert row.offset == len(held)
        held += memoryview(bytes(row.ids)).cast("H").tolist()
    expected = [x for ids in library_ids(path, [r.text for r in docs.collect()]) for x in [*ids, 2]]
    assert sorted(x for held in sequences.values() for x in held) == sorted(expected)
    assert max(map(len, sequences.values())) <= 4096


def test_repeated_rows_each_get_a_place(spark):
    rows = spark.createDataFrame([(1, 7)] * 1000 + [(2, 4096)], "doc_id long, length long")
    found = pack(rows).toPandas()
    assert len(found) == 1001 and not found.duplicated(["sequence_id", "offset"]).any()
    assert found.sequence_id.nunique() == 3
    assert pack(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0)], "doc_id long, length long"))


def test_histogram_packs_hold_every_length():
    rng = random.Random(5)
    counts = dict(pd.Series([rng.randrange(1, 4097) for _ in range(3000)]).value_counts())
    packs = pack_histogram(counts)
    held = {}
    for number, pattern in packs:
        assert sum(length * times for length, times in pattern.items()) <= 4096
        for length, times in pattern.items():
            held[length] = held.get(length, 0) + number * times
    assert held == counts


def held_by(packs, capacity):
    held = {}
    for number, pattern in packs:
        assert number > 0 and sum(length * times for length, times in pattern.items()) <= capacity
        for length, times in pattern.items():
            held[length] = held.get(length, 0) + number * times
    return held


def test_fewest_patterns_hold_every_length_in_few_sequences():
    rng = random.Random(6)
    cases = {
        "any length": ([rng.randrange(1, 1025) for _ in range(5000)], 1.01),
        "about a third": ([rng.randrange(250, 370) for _ in range(5000)], 1.09),
        "all large": ([rng.randrange(600, 1000) for _ in range(500)], None),
        "one": ([1024], 1),
    }
    for lengths, most in cases.values():
        counts = dict(Counter(lengths))
        packs = fewest_patterns(counts, 1024)
        assert held_by(packs, 1024) == counts
        number = sum(n for n, _ in packs)
        assert number <= sum(n for n, _ in best_fit(counts, 1024)) * 1.002
        assert number == len(lengths) if most is None else number <= most * -(-sum(lengths) // 1024)
    assert fewest_patterns({}, 1024) == []


def test_fewest_sequences_hold_every_text_once(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    given = [*texts(), "word " * 3000, None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(given)], "doc_id long, text string, piece string")
    found = pack_fewest(docs, path).toPandas().sort_values(["doc_id", "piece"])
    for i, ids in enumerate(library_ids(path, given)):
        own = found[found.doc_id == i]
        joined = np.concatenate([np.frombuffer(x, "<u2") for x in own.ids])
        assert joined.tolist() == [*ids, 2]
        assert own.piece.tolist() == list(range(len(own))) and own.length.tolist()[1:] == [1024] * (len(own) - 1)
        crcs = [zlib.crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes()) for x in own.ids]
        assert own.ids_crc32.tolist() == crcs and own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    placed = found.sort_values(["sequence_id", "offset"])
    filled = placed.groupby("sequence_id").length
    assert (placed.offset == filled.cumsum() - placed.length).all() and filled.sum().max() <= 1024
    assert pack_fewest(docs.limit(0), path).count() == 0
