import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from arbora.operators.join import join_prepared, prepared_right
from arbora.sources.libsvm import parse_svm_lines
from arbora.streaming import append_stream, read_stream
from arbora.streaming.jobs import encode_subscriber_stream, parse_rating_stream, sales_stream_join


def land(folder, name, rows, columns=("line_id", "line")):
    """Put a parquet file of ``rows`` into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table(dict(zip(columns, map(list, zip(*rows)), strict=True))), f"{folder}/{name}.parquet")


def test_stream_restarts_without_losing_or_repeating_rows(spark, scratch):
    # Made-up LIBSVM lines in three files, of which two arrive after the first run.
    rows = [(i, f"{i % 2} {1 + i % 5}:{i}.5") for i in range(60)]
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    run = lambda: append_stream(parse_svm_lines(read_stream(spark, src), width=5), out, ckpt)
    land(src, "a", rows[:20])
    run()
    assert spark.read.parquet(out).count() == 20
    land(src, "b", rows[20:50])
    land(src, "c", rows[50:])
    assert len(run().recentProgress) >= 2
    final = spark.read.parquet(out)
    assert final.count() == 60 and final.select("line_id").distinct().count() == 60
    batch = parse_svm_lines(spark.read.parquet(src), width=5)
    assert sorted(final.collect()) == sorted(batch.collect())


def test_rating_files_are_taken_once_and_in_order(spark, scratch):
    # Made-up rating files; the second one is deliberately broken at first.
    inbox, run = f"{scratch}/rating_lines.parquet", f"{scratch}/run"
    good = lambda first: [(first, "a,b,rating"), *((first + i, f"{i},,{i % 3}") for i in range(1, 5))]
    land(inbox, "part-1", good(100))
    land(inbox, "part-2", [*good(200)[:3], (203, "1,x,2"), (204, "4,,1")])
    land(inbox, "part-3", good(300))
    for place, name in enumerate(("part-1", "part-2", "part-3")):
        os.utime(f"{inbox}/{name}.parquet", (1_700_000_000 + place,) * 2)
    with pytest.raises(StreamingQueryException, match="bad data line"):
        parse_rating_stream(spark, scratch, run)
    ids = lambda df: sorted(r.line_id for r in df.collect())
    assert ids(spark.read.parquet(f"{run}/output")) == [101, 102, 103, 104]
    # Mended, the job goes on at that file; the header stays that of the first run.
    land(inbox, "part-2", good(200))
    land(inbox, "part-0", good(0))
    found = parse_rating_stream(spark, scratch, run)
    assert ids(found) == [i + k for i in (0, 100, 200, 300) for k in range(1, 5)]
    assert {r.line_id: (r.label, r.features.size) for r in found.collect()}[302] == (2.0, 2)
    assert ids(parse_rating_stream(spark, scratch, run)) == ids(found)


def test_micro_batches_neither_shuffle_nor_sort_the_attributes(spark):
    attributes = spark.range(500).selectExpr("id as parcelid", "id * 2 as rooms")
    sales = spark.range(900).selectExpr("id % 600 as parcelid", "id as sale")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        prepared = prepared_right(attributes, "parcelid", [7])
        joined = join_prepared(sales, prepared, "parcelid", [7])
        assert joined.count() == 900 and joined.where("rooms is null").count() == 100
        plan = joined._jdf.queryExecution().executedPlan().toString()
        # What follows the cached table is the plan that filled it.
        steps = plan.split("InMemoryRelation")[0]
        assert "SortMergeJoin" in steps and steps.count("Exchange") == 1 and steps.count("Sort [") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        prepared.unpersist()


def test_many_rating_files_take_few_micro_batches(spark, scratch):
    # Made-up rating files of one line each, and their header.
    inbox, run = f"{scratch}/rating_lines.parquet", f"{scratch}/run"
    for k in range(50):
        land(inbox, f"part-{k:02}", [(2 * k, "a,rating"), (2 * k + 1, f"{k},{k % 3}")])
    found = parse_rating_stream(spark, scratch, run).collect()
    assert sorted((r.line_id, r.label) for r in found) == [(2 * k + 1, k % 3) for k in range(50)]
    assert len([name for name in os.listdir(f"{run}/checkpoint/commits") if name.isdigit()]) <= 20


def test_sales_in_many_files_take_few_passes_over_the_attributes(spark, scratch):
    # Made-up sales in twelve files; two more arrive after the first run.
    run = f"{scratch}/run"
    land(f"{scratch}/parcel_properties.parquet", "all", [(i, str(i % 7)) for i in range(50)], ("parcelid", "rooms"))
    arrive = lambda k: land(
        f"{scratch}/parcel_sales.parquet", f"part-{k}", [(i, i + k / 100) for i in range(k, k + 45)], ("parcelid", "logerror")
    )
    for k in range(12):
        arrive(k)
    batches = lambda: [name for name in os.listdir(f"{run}/checkpoint/commits") if name.isdigit()]
    assert sales_stream_join(spark, scratch, run).count() == 12 * 45
    assert len(batches()) == 1
    arrive(12)
    arrive(13)
    found = sales_stream_join(spark, scratch, run).collect()
    assert len(batches()) == 2
    expected = [(i, i + k / 100, str(i % 7) if i < 50 else None) for k in range(14) for i in range(k, k + 45)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_restarted_encoding_keeps_its_codes(spark, scratch):
    # Made-up subscribers; the second file brings a value that sorts before the known ones.
    table, run = f"{scratch}/subscribers.parquet", f"{scratch}/run"
    columns = "cust_id string, plan string, unused string"
    spark.createDataFrame([("1", "m", None), ("2", "x", None)], columns).coalesce(1).write.parquet(table)
    encode_subscriber_stream(spark, scratch, run)
    spark.createDataFrame([("3", "a", None), ("4", "x", None)], columns).coalesce(1).write.mode("append").parquet(table)
    rows = encode_subscriber_stream(spark, scratch, run).collect()
    assert sorted((r.cust_id, r.code) for r in rows if r.column_name == "plan" and r.code is not None) == [("1", 0), ("2", 1), ("4", 1)]
    assert sorted(r.cust_id for r in rows if r.column_name == "unused") == ["1", "2", "3", "4"]
