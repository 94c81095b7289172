import datetime as dt
import os
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from arbora.operators import drift
from arbora.operators.drift import value_drift


def brute_distance(own, reference):
    """Cumulative shares compared at every value that occurs."""
    at = np.union1d(own, reference)
    share = lambda values: np.searchsorted(np.sort(values), at, "right") / len(values)
    return np.abs(share(own) - share(reference)).max()


@pytest.mark.parametrize("ranges", [2, 7, 256])
def test_drift_matches_all_values_compared(spark, ranges):
    rng = random.Random(1)
    rows = []
    for _ in range(3000):
        group = rng.choice([None, None, "a", "b"])
        few = rng.choice([None, "1", " 2 ", "x", "0", "-3.5"] if group != "b" else ["9", None])
        rows.append((group, few, rng.gauss(group == "a", 1), None))
    df = spark.createDataFrame(rows, "g string, few string, unique double, empty string")
    found = {(r.group, r.column_name): r for r in value_drift(df, ["few", "unique", "empty"], F.col("g"), ranges=ranges).collect()}
    read = {None: 0.0, "1": 1.0, " 2 ": 2.0, "x": 1.0, "0": 0.0, "-3.5": -3.5, "9": 9.0}
    assert len(found) == 6
    for group in ("a", "b"):
        own, other = ([r for r in rows if r[0] == g] for g in (group, None))
        for name, value in (("few", lambda r: read[r[1]]), ("unique", lambda r: r[2]), ("empty", lambda r: 0.0)):
            row = found[group, name]
            assert row.rows == len(own)
            assert row.distance == pytest.approx(brute_distance([value(r) for r in own], [value(r) for r in other]))
        assert found[group, "few"].null_share == sum(r[1] is None for r in own) / len(own)
    alone = value_drift(df.where("g = 'a'"), ["few"], F.col("g")).first()
    assert alone.distance is None and alone.rows > 0


def test_drift_compares_no_value_with_every_range(spark):
    df = spark.range(100).selectExpr("if(id < 50, null, 'a') as g", "double(id) as x")
    drift = value_drift(df, ["x"], F.col("g"))
    assert "lambda" not in drift._jdf.queryExecution().optimizedPlan().toString()
    assert drift.first().distance == 1.0


def test_drift_sorts_one_range_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(drift, "RANGE_ROWS", 10)
    monkeypatch.setattr(drift, "LEAST_RANGES", 3)
    for rows, ranges in ((20, 3), (170, 17)):
        df = spark.range(rows).selectExpr("if(id % 2 = 0, null, 'a') as g", "double(id) as x")
        found = value_drift(df, ["x"], F.col("g"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        exchange = re.search(r"Exchange (\w+)\(.*, (\d+)\), ", plan[plan.index("Window") :])
        assert exchange.groups() == ("shufflepartitionidpassthrough", str(ranges))
        assert found.first().distance == pytest.approx(2 / rows)


def test_drift_of_no_rows_is_empty(spark):
    df = spark.createDataFrame([], "g string, x double, t string")
    assert value_drift(df, ["x", "t"], F.col("g")).collect() == []


def test_drift_keeps_odd_numbers_and_repeated_rows(spark):
    nan = float("nan")
    rows = [(None, -0.0), (None, 0.0), (None, None), (None, nan), ("a", nan), ("a", nan), ("a", None), ("a", 0.0)] * 3
    df = spark.createDataFrame(rows, "g string, x double")
    for ranges in (1, 5):
        row = value_drift(df, ["x"], F.col("g"), ranges=ranges).first()
        assert (row.rows, row.null_share, row.distance) == (12, 0.25, 0.25)
    assert value_drift(df.where("g is null"), ["x"], F.col("g")).collect() == []


def small_tables(spark, folder, sold):
    """Made-up sales (parcel, error, date, load time) of parcels whose error depends on their rooms."""
    spark.createDataFrame(sold, "parcelid long, logerror double, transactiondate string, loaded_at timestamp_ntz").write.parquet(
        f"{folder}/parcel_sales.parquet"
    )
    rows = [(i, str(i % 5), "N/A" if i % 2 else None) for i in range(50)]
    spark.createDataFrame(rows, "parcelid long, rooms string, zone string").write.parquet(f"{folder}/parcel_properties.parquet")
