import math

from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from arbora.functions import lenient_number, number_or_null, sparse_vector, split_label, split_unit, trim_control


def test_numbers_follow_the_text_rule(spark):
    texts = ["12", " 3.5\t", "-1e3", "+.5", "5.", "N/A", "1,250", "R1", "NaN", "Infinity", "1_000", "1d", "", None,
             "2016-01-01", "?"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["n"] for r in df.select("t", number_or_null("t").alias("n")).collect()}
    assert got["12"] == 12.0 and got[" 3.5\t"] == 3.5 and got["-1e3"] == -1000.0
    assert got["+.5"] == 0.5 and got["5."] == 5.0
    for bad in ["N/A", "1,250", "R1", "NaN", "Infinity", "1_000", "1d", "", None, "2016-01-01", "?"]:
        assert got[bad] is None, bad


def test_only_numbers_are_cast(spark):
    # Line and paragraph separators are no padding; a failed cast would cost an exception each.
    texts = ["\x007\n", "7\x85", "7\u2028", "\u0667", "0x1p3", "1e", ".", "-", "", " ", "1 2", "1e400"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(number_or_null("t").alias("n"))
    assert [r.n for r in df.collect()] == [7.0, *[None] * 10, math.inf]
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RLIKE") < plan.index("cast(")


def test_lenient_numbers(spark):
    df = spark.createDataFrame([("7",), (None,), ("CENTRAL",), (" 2.5 ",)], "t string")
    assert [r[0] for r in df.select(lenient_number("t")).collect()] == [7.0, 0.0, 1.0, 2.5]


def test_trim_removes_control_characters_only_at_the_ends(spark):
    df = spark.createDataFrame([("\t a b \x01",)], "t string")
    assert df.select(trim_control("t")).first()[0] == "a b"


def test_split_unit_matches_known_hashes(spark):
    df = spark.range(10).select(F.col("id").alias("k"))
    u = {r["k"]: r["u"] for r in df.select("k", split_unit(123, "k").alias("u")).collect()}
    expected = [265761737, 559194351, 2477379972, 3460152716, 3276589385]
    for k, h in enumerate(expected):
        assert math.isclose(u[k], h / 2**32, rel_tol=0, abs_tol=1e-15)
    parts = {r["k"]: r["s"] for r in df.select("k", split_label(123, 0.7, "k").alias("s")).collect()}
    assert {k for k, s in parts.items() if s == "test"} == {3, 4}
    parts = {r["k"]: r["s"] for r in df.select("k", split_label(123, 0.8, "k").alias("s")).collect()}
    assert {k for k, s in parts.items() if s == "test"} == {3}


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.col("id").alias("k"))
    a = df.select("k", split_label(123, 0.7, "k").alias("s"))
    b = df.repartition(7).select("k", split_label(123, 0.7, "k").alias("s"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_sparse_vector_keeps_explicit_zeros_and_precision(spark):
    df = spark.createDataFrame(
        [([0, 2], [0.0, 0.1 + 0.2]), ([1], [float("nan")]), ([], [])], "i array<int>, v array<double>"
    )
    rows = df.select(sparse_vector(3, F.col("i"), F.col("v")).alias("x")).collect()
    assert rows[0]["x"] == SparseVector(3, [0, 2], [0.0, 0.1 + 0.2])
    assert list(rows[0]["x"].indices) == [0, 2]
    assert math.isnan(rows[1]["x"][1])
    assert rows[2]["x"].numNonzeros() == 0 and rows[2]["x"].size == 3
