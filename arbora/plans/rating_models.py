"""Rating forests trained from exported files, and the choice of their depth.

Input: ``subscribers``, as in ``arbora.plans.subscribers``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.functions.hashing import split_label
from arbora.learn.forest import fit_forest_classifier, training_rows
from arbora.learn.metrics import accuracy
from arbora.learn.report import write_report
from arbora.learn.tuning import tune_forest_depth
from arbora.operators.encode import encode, fit_dictionary, persist_dictionary, read_dictionary
from arbora.operators.features import dense_examples
from arbora.plans.subscribers import KEY, LABEL, SEED, THRESHOLD, TRAIN_FRACTION, numeric_columns, rating_examples, subscribers
from arbora.sources.csv import read_csv_text, write_csv
from arbora.workspace import new_run_dir

log = logging.getLogger(__name__)

FOLDS = 3


def export_rated_subscribers(spark: SparkSession, folder: str, csv_path: str, dictionary_path: str) -> str:
    """Write the rated subscribers as encoded CSV files, ``cust_id`` first and the rating last,
    and the dictionary. Text columns with too many values for codes are left out.
    Returns ``"written"``, or ``"exists"`` for an existing CSV target, when nothing is written."""
    rated = subscribers(spark, folder).where(F.col(LABEL).isNotNull())
    dictionary = fit_dictionary(rated, threshold=THRESHOLD, exclude=[KEY])
    features = [c for c in rated.columns if c not in (KEY, LABEL)]
    numeric = numeric_columns(rated, [c for c in features if c not in dictionary.values])
    kept = [c for c in features if c in dictionary.values or c in numeric]
    status = write_csv(encode(rated.select(KEY, *kept, LABEL), dictionary), csv_path)
    if status == "written":
        persist_dictionary(dictionary.to_frame(spark), path=dictionary_path)
    return status


def rate_from_files(spark: SparkSession, csv_path: str, dictionary_path: str, report: str) -> DataFrame:
    """Train the rating forest on exported files alone and predict the held-out subscribers'
    ratings, decoded through the dictionary. ``report`` is a new folder for the test
    error, the trees' nodes and weights, and the features' importances."""
    rows = read_csv_text(spark, csv_path)
    key, *features, label = rows.columns
    examples = dense_examples(rows.withColumn(key, F.col(key).cast("long")), label, features, keep=[key])
    examples = training_rows(examples.withColumn("split", split_label(SEED, TRAIN_FRACTION, key)), key)
    train = examples.where("split = 'train'")
    model = fit_forest_classifier(
        train, index_rows=examples, max_categories=min(THRESHOLD, train.count()),
        num_trees=10, max_depth=5, max_bins=100, seed=SEED,
    )
    test = model.transform(examples.where("split = 'test'"))
    error = accuracy(test, "prediction", "indexed_label").first()
    write_report(spark, {"test_rows": error["rows"], "test_error": error["test_error"]}, report, model)
    # At most as many rows as there are codes for one column.
    ratings = read_dictionary(spark, dictionary_path).where(F.col("column_name") == label).select("code", "value")
    decoded = lambda code, name: F.broadcast(ratings.select(F.col("code").alias(code), F.col("value").alias(name)))
    return (
        test.select(key, F.col("label").cast("int").alias("own"), F.col("predicted_label").cast("double").cast("int").alias("other"))
        .join(decoded("own", "rating"), "own")
        .join(decoded("other", "predicted_rating"), "other")
        .select(key, "rating", "predicted_rating")
    )


def train_rating_from_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the rated subscribers to ``target`` (``csv``, ``dictionary``), train the rating forest from
    those files and return the held-out subscribers' ratings; ``target/report`` holds the report.
    By default the target is a new folder; existing CSV files there are an error."""
    target = target or new_run_dir(spark, "train_rating_from_files")
    if export_rated_subscribers(spark, folder, f"{target}/csv", f"{target}/dictionary") == "exists":
        raise FileExistsError(f"{target}/csv exists; nothing was written")
    return rate_from_files(spark, f"{target}/csv", f"{target}/dictionary", f"{target}/report")


def tune_rating_forest(spark: SparkSession, folder: str, depths: Sequence[int] = (3, 5, 8)) -> DataFrame:
    """Which depth suits the rating forest best, by three-fold cross-validation over the
    training subscribers, and how well does it do on the others?"""
    rated = subscribers(spark, folder).where(F.col(LABEL).isNotNull())
    examples, _, _ = rating_examples(rated)
    examples = training_rows(examples.withColumn("split", split_label(SEED, TRAIN_FRACTION, KEY)), KEY)
    digits = F.substring(F.md5(F.concat(F.lit("fold:"), F.col(KEY).cast("string"))), 1, 8)
    return tune_forest_depth(
        examples.where("split = 'train'"), examples.where("split = 'test'"), F.conv(digits, 16, 10).cast("long") % FOLDS, depths,
        folds=FOLDS, max_categories=THRESHOLD, num_trees=10, max_bins=100, seed=SEED,
    )
