import random
from collections import Counter

import pytest
from pyspark.ml.feature import Imputer
from pyspark.sql import functions as F

from arbora.operators import (
    approx_cardinality,
    best_split,
    cardinality,
    column_means,
    encode,
    encoded_rows,
    fill_means,
    first_rows,
    fit_dictionary,
    fit_means,
    hot_keys,
    join_coverage,
    left_join,
)
from arbora.operators.encode import decode
from arbora.operators.profile import bin_edges

FOUR_ROWS = [("0", "2", None, "3"), ("1", "7", "5", "1"), ("0", "1", "2", None), ("1", None, None, None)]


@pytest.fixture()
def four(spark):
    return spark.createDataFrame(FOUR_ROWS, "l string, b string, c string, d string")


def test_means_cardinality_dictionary_on_four_rows(spark, four):
    means = {r.column_name: (r.mean, r.numbers) for r in column_means(four).collect()}
    assert means["b"][0] == pytest.approx(10 / 3) and means["c"] == (3.5, 2) and means["d"] == (2.0, 2)
    card = {r.column_name: r.distinct_values for r in cardinality(four, threshold=3).collect()}
    assert card == {"l": 2, "b": 4, "c": 3, "d": 3}
    d = fit_dictionary(four, threshold=3, screen=False)
    assert d.values == {"l": ["0", "1"], "c": ["2", "5"], "d": ["1", "3"]}
    enc = encode(four, d).collect()
    assert [tuple(r) for r in enc] == [(0, "2", None, 1), (1, "7", 1, 0), (0, "1", 0, None), (1, None, None, None)]


def test_screened_and_exact_dictionaries_agree(spark):
    rng = random.Random(7)
    rows = [(i, str(rng.randint(0, 50)), f"v{rng.randint(0, 500)}", None, rng.choice(["y", "Y", " y", None]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, small string, big string, empty string, flag string")
    a = fit_dictionary(df, threshold=100, screen=True)
    b = fit_dictionary(df, threshold=100, screen=False)
    assert a.values == b.values
    assert a.values["empty"] == [] and "big" not in a.values and "id" not in a.values
    assert a.values["flag"] == sorted({" y", "Y", "y"})


def test_decoding_undoes_encoding(spark):
    rows = [(i, f"k{i % 7}", None if i % 5 == 0 else f"t\\t{i % 3}") for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    d = fit_dictionary(df, threshold=10, exclude=["id"])
    codes = encoded_rows(df, d, ["id"], with_value=True)
    back = decode(codes.withColumnRenamed("value", "original"), d.to_frame(spark))
    assert back.where(~F.col("original").eqNullSafe(F.col("value"))).count() == 0


def test_approx_cardinality_is_close(spark):
    df = spark.range(20000).select((F.col("id") % 1234).cast("string").alias("a"), F.lit(None).cast("string").alias("n"))
    est = {r.column_name: r.estimate for r in approx_cardinality(df).collect()}
    assert abs(est["a"] - 1234) / 1234 < 0.05 and est["n"] == 0.0


def test_fill_means_keeps_types(spark):
    df = spark.createDataFrame([(0, 2, None, "3"), (1, 7, 5.0, "1"), (0, 1, 2.0, None), (1, None, float("nan"), None)],
                               "l int, b int, c double, d string")
    means = fit_means(df, ["b", "c", "d"])
    out = fill_means(df, means).collect()
    assert [r.b for r in out] == [2, 7, 1, 3]
    assert [r.c for r in out] == [3.5, 5.0, 2.0, 3.5]
    assert [r.d for r in out] == ["3", "1", "2.0", "2.0"]
    text = spark.createDataFrame([("2",), ("7",), ("1",), (None,)], "b string")
    assert fill_means(text, fit_means(text, ["b"])).collect()[3].b == "3.3333333333333335"


def test_fits_take_a_view_name(spark):
    df = spark.createDataFrame(
        [("2", "x", 1.5), ("7", None, None), (" 1 ", "y", 2.5), (None, "x", None), ("n/a", "z", 4.0)],
        "a string, b string, c double",
    )
    df.createOrReplaceTempView("fit_source")
    assert fit_means("fit_source", ["a", "c"]) == fit_means(df, ["a", "c"])
    assert fit_means("fit_source", ["c"])["c"] == spark.sql(
        "select avg(c) from fit_source where c is not null").first()[0]
    by_name = fit_dictionary("fit_source", threshold=4, screen=False)
    assert by_name.values == fit_dictionary(df, threshold=4, screen=False).values
    assert "a" not in by_name.values and by_name.distinct_values["a"] == 5
    assert by_name.values["b"] == [
        r.b for r in spark.sql("select distinct b from fit_source where b is not null order by b").collect()]


def test_salted_left_join_equals_plain_join(spark):
    rng = random.Random(3)
    # Made-up facts where key 1 holds a third of the rows.
    left = [(1 if i % 3 == 0 else rng.randint(2, 60), float(i)) for i in range(3000)] + [(None, -1.0)]
    right = [(k, f"a{k}") for k in range(1, 50)] + [(1, "again"), (5, "dup"), (None, "nullkey")]
    lf = spark.createDataFrame(left, "k bigint, v double")
    rf = spark.createDataFrame(right, "k bigint, attr string")
    assert hot_keys(lf, "k") == [1]
    got = Counter(tuple(r) for r in left_join(lf, rf, "k").collect())
    rmap = {}
    for k, a in right:
        if k is not None:
            rmap.setdefault(k, []).append(a)
    expected = Counter()
    for k, v in left:
        for a in rmap.get(k, [None]):
            expected[(k, v, a)] += 1
    assert got == expected
    cov = join_coverage(lf, rf, "k").first()
    assert cov.sale_rows == len(left) and cov.joined_rows == sum(expected.values())
    assert cov.top_parcel_rows == 1000 and cov.parcels == len({k for k, _ in left if k is not None})


def test_best_split_matches_brute_force(spark):
    rng = random.Random(11)
    pts = [(float(rng.randint(0, 40)), rng.gauss(0, 1) + (2.0 if i % 2 else 0.0)) for i in range(800)]
    pts += [(None, 5.0)]
    df = spark.createDataFrame(pts, "x double, y double")
    got = best_split(df, "x", "y", values_per_range=5).first()
    xs = sorted({x for x, _ in pts if x is not None})
    best = None
    for a, b in zip(xs, xs[1:]):
        t = (a + b) / 2
        left = [y for x, y in pts if x is not None and x <= t]
        right = [y for x, y in pts if x is not None and x > t]
        sse = sum((y - sum(left) / len(left)) ** 2 for y in left) + sum((y - sum(right) / len(right)) ** 2 for y in right)
        if best is None or sse < best[0] - 1e-9:
            best = (sse, t, len(left), len(right))
    assert got.threshold == best[1] and (got.left_rows, got.right_rows) == best[2:]
    one = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert best_split(one, "x", "y").count() == 0


def test_first_rows_are_ordered(spark):
    df = spark.createDataFrame([(3, "b"), (1, "z"), (2, "a"), (1, "a")], "k int, t string")
    assert [tuple(r) for r in first_rows(df, 3, ["k", "t"]).collect()] == [(1, "a"), (1, "z"), (2, "a")]


def test_bin_edges_bracket_ranks(spark):
    df = spark.range(10000).select((F.col("id") * 7 % 10000).cast("string").alias("v"))
    edges = bin_edges(df, ["v"], bins=32).orderBy("bin").collect()
    assert len(edges) == 31
    for e in edges:
        assert abs(e.edge - e.bin / 32 * 10000) <= 0.01 * 10000 + 1


def test_fill_means_equals_imputer(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(1.0, None), (None, 4.0), (nan, 2.5), (7.0, nan), (2.0, 10.0), (None, None)], "a double, b double")
    ours = fill_means(df, fit_means(df, ["a", "b"])).collect()
    imputer = Imputer(inputCols=["a", "b"], outputCols=["a_filled", "b_filled"], strategy="mean")
    theirs = imputer.fit(df).transform(df).select("a_filled", "b_filled").collect()
    assert [v for r in ours for v in (r.a, r.b)] == pytest.approx([v for r in theirs for v in r])
