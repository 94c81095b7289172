"""Round trips and batch-versus-stream equalities for jobs without reference SQL."""

import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from arbora.operators import decode, fit_dictionary, persist_dictionary, read_dictionary
from arbora.operators.encode import encode_to_csv
from arbora.plans import parcels, ratings, subscribers, svm
from arbora.sources.csv import read_csv_text
from arbora.streaming import jobs as streams

NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
EDGE = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+$")


def lenient(v):
    if v is None:
        return 0.0
    t = EDGE.sub("", v)
    return float(t) if NUM.fullmatch(t) else 1.0


def test_parcel_examples_match_a_python_build(spark, sf001):
    con = duckdb.connect()
    joined = con.sql(
        f"SELECT s.*, p.* EXCLUDE (parcelid) FROM read_parquet('{sf001}/parcel_sales.parquet') s "
        f"LEFT JOIN read_parquet('{sf001}/parcel_properties.parquet') p ON s.parcelid = p.parcelid"
    ).fetchall()
    expected = sorted(
        (r[0], r[2], r[1], tuple(lenient(v) for v in (r[2], *r[4:]))) for r in joined
    )
    got = sorted(
        (r.parcelid, r.transactiondate, r.label, tuple(r.features.toArray().tolist()))
        for r in parcels.parcel_examples(spark, sf001).collect()
    )
    assert got == expected
    short = parcels.parcel_examples(spark, sf001, drop_last=True).first()
    assert short.features.size == 24


def test_encoded_csv_decodes_to_the_original(spark, sf001, scratch):
    subs = subscribers.subscribers(spark, sf001)
    result = subscribers.encode_job(spark, subs, f"{scratch}/csv", f"{scratch}/dictionary")
    assert result.status == "written"
    again = subscribers.encode_job(spark, subs, f"{scratch}/csv", f"{scratch}/other")
    assert again.status == "exists" and again.dictionary_path is None
    encoded = read_csv_text(spark, f"{scratch}/csv")
    assert encoded.columns == subs.columns and encoded.count() == subs.count()
    dictionary = spark.read.parquet(f"{scratch}/dictionary")
    encoded_cols = [r.column_name for r in result.summary.where("encoded").collect()]
    stacked = encoded.select(
        "cust_id",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("code"))
                           for c in encoded_cols])),
    )
    decoded = decode(stacked, dictionary).select("cust_id", "column_name", "value")
    original = subs.select(
        F.col("cust_id").cast("string").alias("cust_id"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in encoded_cols])),
    )
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0


def test_dictionary_keeps_tabs_and_newlines(spark, scratch):
    # Made-up values with a tab, a newline and padding.
    rows = [("a\tb",), ("line\nbreak",), (" padded ",), (None,), ("a\tb",)]
    df = spark.createDataFrame(rows, "v string")
    frame = fit_dictionary(df, threshold=10).to_frame(spark)
    earlier = fit_dictionary(spark.createDataFrame([("old",)], "v string"), threshold=10).to_frame(spark)
    persist_dictionary(earlier, path=f"{scratch}/d")
    persist_dictionary(frame, path=f"{scratch}/d")
    back = sorted((r.code, r.value) for r in read_dictionary(spark, f"{scratch}/d").collect())
    assert back == [(0, " padded "), (1, "a\tb"), (2, "line\nbreak")]


def test_streams_equal_their_batch_jobs(spark, sf001):
    def rows(df):
        return sorted((r.line_id, r.label, tuple(r.features.toArray().tolist())) for r in df.collect())

    assert rows(streams.parse_svm_stream(spark, sf001)) == rows(svm.parse_svm_lines(spark, sf001))
    assert rows(streams.parse_rating_stream(spark, sf001)) == rows(ratings.parse_rating_lines(spark, sf001))


def test_stream_scores_equal_batch_scores(spark, sf001):
    streamed = streams.score_sales_stream(spark, sf001)
    model = parcels.train_boosted(spark, sf001).model
    batch = model.transform(parcels.parcel_examples(spark, sf001)).select(
        "parcelid", F.col("label").alias("logerror"), "transactiondate", "loaded_at", "prediction"
    )
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_encoded_attributes_decode_to_the_original(spark, data_root, scratch):
    # The odd tables repeat keys and rows and hold nulls.
    props = parcels.properties(spark, f"{data_root}/odd")
    result = encode_to_csv(spark, props, f"{scratch}/csv", f"{scratch}/dictionary", exclude=["parcelid"], screen=True)
    assert result.status == "written"
    encoded_cols = [r.column_name for r in result.summary.where("encoded").collect()]
    assert encoded_cols and "parcelid" not in encoded_cols
    values = {}
    for r in spark.read.parquet(f"{scratch}/dictionary").collect():
        values[(r.column_name, r.code)] = r.value
    encoded = read_csv_text(spark, f"{scratch}/csv")
    decoded = Counter(
        tuple(None if r[c] is None else values[(c, int(r[c]))] for c in encoded_cols)
        for r in encoded.select(*encoded_cols).collect()
    )
    original = Counter(tuple(r) for r in props.select(*encoded_cols).collect())
    assert decoded == original


def test_catalog_readers_see_only_the_newest_dictionary(spark, scratch):
    frame = lambda value: spark.createDataFrame([("c", 0, value)], "column_name string, code int, value string")
    for value in ("old", "new"):
        persist_dictionary(frame(value), f"{scratch}/d", name="test_dictionary")
        assert [r.value for r in spark.table("test_dictionary").collect()] == [value]
    broken = frame("x").withColumn("value", F.raise_error(F.lit("the writer stops")).cast("string"))
    with pytest.raises(Exception, match="the writer stops"):
        persist_dictionary(broken, f"{scratch}/d", name="test_dictionary")
    assert [r.value for r in spark.table("test_dictionary").collect()] == ["new"]
    assert [r.value for r in read_dictionary(spark, f"{scratch}/d").collect()] == ["new"]
