import os

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from arbora.learn.tuning import tune_forest_depth
from arbora.plans import rating_models
from arbora.plans.subscribers import subscribers


def test_ratings_come_from_the_files_alone(spark, sf001, scratch):
    target = f"{scratch}/run"
    found = rating_models.train_rating_from_files(spark, sf001, target).toPandas()
    table = subscribers(spark, sf001).select("cust_id", "rating").where("rating is not null").toPandas()
    own = found.merge(table, on="cust_id")
    assert len(own) == len(found) and found.cust_id.is_unique and (own.rating_x == own.rating_y).all()
    assert set(found.predicted_rating) <= set(table.rating)
    right = (found.rating == found.predicted_rating).mean()
    assert right > found.rating.value_counts(normalize=True).max()
    metrics = {r.metric: r.value for r in spark.read.parquet(f"{target}/report/metrics").collect()}
    assert metrics["test_error"] == pytest.approx(1 - right) and metrics["test_rows"] == len(found)
    assert spark.read.parquet(f"{target}/report/trees").count() == 10
    assert spark.read.parquet(f"{target}/report/nodes").select("tree_id").distinct().count() == 10

    def files():
        return sorted((f, os.stat(os.path.join(d, f)).st_mtime_ns) for d, _, names in os.walk(target) for f in names)

    before = files()
    with pytest.raises(FileExistsError):
        rating_models.train_rating_from_files(spark, sf001, target)
    assert files() == before


def test_depth_is_chosen_without_the_test_rows(spark):
    rows = spark.range(900).select(
        "id",
        ((F.col("id") % 2 + F.floor(F.col("id") / 2) % 2) % 2).cast("double").alias("label"),
        array_to_vector(F.array(*[(F.floor(F.col("id") / n) % 2).cast("double") for n in (1, 2)], F.rand(5))).alias("features"),
    ).checkpoint()
    train, test = rows.where("id < 600"), rows.where("id >= 600")
    options = {"folds": 3, "max_categories": 2, "num_trees": 10, "seed": 1}
    report = lambda tested: {r.max_depth: r for r in tune_forest_depth(train, tested, F.col("id") % 3, [4, 1], **options).collect()}
    found = report(test)
    assert found[4].chosen and not found[1].chosen and found[4].accuracy > found[1].accuracy
    assert found[4].rows == 600 and found[4].test_rows == 300 and found[4].test_accuracy > 0.9 and found[1].test_accuracy is None
    other = report(test.withColumn("label", 1 - F.col("label")))
    assert [r.accuracy for r in other.values()] == [r.accuracy for r in found.values()] and other[4].test_accuracy < 0.1
