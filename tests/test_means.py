import pytest
from pyspark.sql import functions as F

from arbora.operators.profile import column_means


def test_means_do_not_depend_on_partitioning(spark):
    df = spark.range(5000).select((F.rand(3) * F.pow(F.lit(10.0), F.col("id") % 7)).cast("string").alias("v")).cache()
    means = {column_means(df.repartition(n), ["v"]).first()["mean"] for n in (1, 4, 7)}
    df.unpersist()
    assert len(means) == 1


def test_means_of_very_large_and_very_small_numbers(spark):
    rows = [("1e30", "1e-20", "1e308", "2", "1"), ("2e30", " 3e-20", "-1e308", "x", "2"), (None, "NaN", "1e308", None, "2")]
    df = spark.createDataFrame(rows * 50, "large string, small string, limit string, few string, thirds string")
    for parts in (1, 4, 7):
        found = {r.column_name: (r.mean, r.numbers) for r in column_means(df.repartition(parts)).collect()}
        assert found == {
            "large": (1.5e30, 100), "small": (pytest.approx(2e-20), 100), "limit": (pytest.approx(1e308 / 3), 150), "few": (2.0, 50),
            "thirds": (5 / 3, 150),
        }
