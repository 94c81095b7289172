"""SentencePiece encoding through a table of distinct chunks.

When no piece of a model crosses a white-space marker, a text falls into
chunks (markers and the word after them) that are segmented independently.
Each worker keeps a table of the distinct chunks it has met, segments each once,
and joins the ids back by position. Texts stay in the task that read them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.llm.frames import documents, tokenizer_file
from arbora.llm.words import slices

MARK = "▁"
TABLE_CHUNKS = 400_000
LONGEST_TABLED = 64


@cache
def load_model(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


@cache
def chunks_are_independent(path: str) -> bool:
    """Whether the model normalises nothing but spaces and no piece has a
    white-space marker after another character."""
    model = load_model(path)
    crossing = re.compile(f"[^{MARK}]{MARK}")
    if any(crossing.search(model.id_to_piece(i)) for i in range(model.get_piece_size())):
        return False
    probe = "  AÅﬁ①  á\t\n e  "
    return model.normalize(probe) == MARK + probe.replace(" ", MARK)


class ChunkTable(dict):
    """Ids (32-bit, as bytes) of each chunk met so far. It is emptied when it
    holds ``TABLE_CHUNKS``, and chunks over ``LONGEST_TABLED`` characters are
    not kept, so its memory is bounded; neither changes a result."""

    def __init__(self, model) -> None:
        self.model = model

    def __missing__(self, chunk: str) -> bytes:
        # The model puts a marker before every text, which stands for the first space.
        ids = self.model.encode(chunk[1:]) if len(chunk) > 1 else [self.model.piece_to_id(MARK)]
        packed = np.array(ids, np.int32).tobytes()
        if len(chunk) <= LONGEST_TABLED:
            if len(self) >= TABLE_CHUNKS:
                self.clear()
            self[chunk] = packed
        return packed


@cache
def chunk_table(path: str) -> ChunkTable:
    """The table that all tasks of a worker process share."""
    return ChunkTable(load_model(path))


def encode_texts(texts: list[str | None], path: str, table: ChunkTable) -> list[np.ndarray]:
    """Ids of each text, as the library's ``encode`` gives them."""
    if not chunks_are_independent(path):
        return [np.array(table.model.encode(t or ""), np.int32) for t in texts]
    chunks = re.compile(" +[^ ]*").findall
    # A marker written in the text itself equals a space to the model.
    marked = (" " + t.replace(MARK, " ") if t else "" for t in texts)
    return [np.frombuffer(b"".join([table[c] for c in chunks(t)]), np.int32) for t in marked]


def round_trip(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row ``key``, ``ids`` (the text's piece ids, without begin or end
    ids) and ``decoded`` (the text those ids stand for). A null or empty text
    has no ids and decodes to the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_table(model_file)
        for batch in batches:
            texts = [t or "" for t in batch["body"].to_pylist()]
            for part in slices(texts):
                ids = encode_texts(texts[part], model_file, table)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = [
                    batch["doc"].slice(part.start, part.stop - part.start),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    pa.array([table.model.decode(x.tolist()) for x in ids], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "ids", "decoded"])

    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("body"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"doc {kind}, ids array<int>, decoded string").withColumnRenamed("doc", key)


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How many pieces has each document, and what do its ids decode to?"""
    docs = round_trip(documents(spark, folder), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
