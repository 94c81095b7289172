"""Exact copies found by progressive refinement: texts are grouped by length,
those that share a length by a hash of their first characters, and only those
that still share one by a hash of the whole text.

Each refinement marks rows through a bit table of bounded size, so texts are
not shuffled to be compared, and a group of any size is counted by partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.llm.frames import documents, mark_repeated, spare

PREFIX_CHARS = 256


def _with_digest(docs: DataFrame, text: str, digest: str) -> DataFrame:
    """Add ``digest``: the SHA-256 of the text where another row may hold the
    same text, null where certainly none does."""
    body = F.coalesce(F.col(text), F.lit(""))
    length, start = spare(docs, "same_length"), spare(docs, "same_start")
    docs_by_length = mark_repeated(docs, F.octet_length(body).cast("long"), length)
    prefix = F.when(F.col(length), F.xxhash64(F.octet_length(body), F.left(body, F.lit(PREFIX_CHARS))))
    refined = mark_repeated(docs_by_length, prefix, start)
    return refined.withColumn(digest, F.when(F.col(start), F.sha2(body, 256))).drop(length, start)


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``keep_id`` (the largest ``key`` among rows of
    equal text), ``group_size`` and ``kept``.

    Texts are equal when identical; null counts as the empty text. Rows that
    repeat both key and text all get the same answer; a null key is never
    kept beside another key. An empty table gives an empty result. Columns of
    ``docs`` called like the three added ones are replaced.
    """
    docs = docs.drop(*({"keep_id", "group_size", "kept"} - {key, text}))
    digest = spare(docs, "digest")
    rows = _with_digest(docs, text, digest)
    length = spare(docs, "length")
    copies = rows.where(F.col(digest).isNotNull()).withColumn(length, F.octet_length(F.coalesce(text, F.lit(""))))
    groups = copies.groupBy(digest).agg(
        F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.max(length).alias(length)
    )
    # With the length as a second key both sides are dealt anew, so adaptive execution can split a large group.
    shared = copies.join(groups, [digest, length])
    alone = rows.where(F.col(digest).isNull()).withColumns({"keep_id": F.col(key), "group_size": F.lit(1).cast("long")})
    columns = [*docs.columns, "keep_id", "group_size"]
    return (
        alone.select(*columns)
        .unionByName(shared.select(*columns))
        .withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id")))
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: that of the largest
    ``key`` (a hash of the row settles ties, null keys come last)."""
    digest = spare(docs, "digest")
    rows = _with_digest(docs, text, digest)
    order = F.struct(F.col(key), F.xxhash64(*docs.columns))
    best = (
        rows.where(F.col(digest).isNotNull())
        .groupBy(digest)
        .agg(F.max_by(F.struct(*docs.columns), order).alias("row"))
        .select("row.*")
    )
    return rows.where(F.col(digest).isNull()).select(*docs.columns).unionByName(best)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays?"""
    docs = documents(spark, folder).select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return copy_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
