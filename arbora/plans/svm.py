"""LIBSVM lines: parsing, validation, slot indexing, a 10-tree forest
classifier and a 20-tree regression forest.

Input: ``svm_lines`` (line_id, line). Examples are split 70/30 by a hash of
``line_id``; slots with at most 4 distinct values are categorical.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.functions.hashing import split_label
from arbora.learn import inspect
from arbora.learn.forest import fit_forest_classifier, fit_forest_regressor, last_stage, training_rows
from arbora.learn.indexers import fit_slot_indexer, slot_category_table
from arbora.learn.metrics import accuracy, rmse
from arbora.learn.report import write_report
from arbora.sources.libsvm import check_svm_lines as check_lines
from arbora.sources.libsvm import parse_svm_lines as parse_lines
from arbora.sources.tables import read_table
from arbora.plans import sqltext as sql
from arbora.workspace import new_run_dir

SEED = 123
TRAIN_FRACTION = 0.7
MAX_CATEGORIES = 4

_KEPT_LINES = rf"""
(SELECT line, kept, string_split_regex(t, '[\x00-\x20]+') AS tok
 FROM (SELECT line, t, t <> '' AND NOT starts_with(t, '#') AS kept
       FROM (SELECT line, {sql.trimmed('line')} AS t FROM svm_lines)))
"""
# Reference SQL for the jobs below (tables as views under their names).
CHECK_SVM_LINES_SQL = f"""
SELECT count(*) AS lines,
       count(*) FILTER (WHERE kept) AS examples,
       count(*) FILTER (WHERE NOT kept) AS skipped,
       CAST(coalesce(max(CASE WHEN kept THEN
            list_max(list_transform(tok[2:], lambda x: CAST(split_part(x, ':', 1) AS INTEGER))) END), 0) AS INTEGER)
           AS width,
       count(DISTINCT CASE WHEN kept THEN TRY_CAST(tok[1] AS DOUBLE) END) AS labels,
       CAST(coalesce(sum(CASE WHEN kept THEN
            len(list_filter(tok[2:], lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE) = 0)) END), 0) AS BIGINT)
           AS explicit_zeros,
       count(*) FILTER (WHERE kept) - count(DISTINCT CASE WHEN kept THEN line END) AS repeated_lines
FROM {_KEPT_LINES}
"""
INDEX_SVM_FEATURES_SQL = f"""
WITH kk AS (SELECT tok FROM {_KEPT_LINES} WHERE kept),
     pairs AS (SELECT CAST(split_part(x, ':', 1) AS INTEGER) - 1 AS slot, CAST(split_part(x, ':', 2) AS DOUBLE) AS value
               FROM (SELECT unnest(tok[2:]) AS x FROM kk)),
     width AS (SELECT coalesce(max(slot) + 1, 0) AS w FROM pairs),
     named AS (SELECT slot, count(*) AS n FROM pairs GROUP BY slot),
     vals AS (SELECT DISTINCT slot, value FROM pairs
              UNION
              SELECT s.range AS slot, 0.0 AS value FROM range(0, (SELECT w FROM width)) s
              LEFT JOIN named ON named.slot = s.range
              WHERE coalesce(named.n, 0) < (SELECT count(*) FROM kk)),
     cats AS (SELECT slot FROM vals GROUP BY slot HAVING count(*) <= {MAX_CATEGORIES})
SELECT CAST(v.slot AS INTEGER) AS slot, v.value,
       CAST(row_number() OVER (PARTITION BY v.slot ORDER BY CASE WHEN v.value = 0 THEN 0 ELSE 1 END, v.value) - 1
            AS INTEGER) AS code
FROM vals v JOIN cats ON v.slot = cats.slot
"""


def svm_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "svm_lines")


def parse_svm_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled sparse examples, width = largest index in the table."""
    return parse_lines(svm_lines(spark, folder))


def check_svm_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Kept and skipped lines, width, labels, explicit zeros and repeats."""
    return check_lines(svm_lines(spark, folder))


def index_svm_features(spark: SparkSession, folder: str) -> DataFrame:
    """``(slot, value, code)`` of the slots with at most 4 distinct values."""
    model = fit_slot_indexer(parse_svm_lines(spark, folder), MAX_CATEGORIES)
    return slot_category_table(spark, model)


def split_examples(spark: SparkSession, folder: str) -> DataFrame:
    ex = parse_svm_lines(spark, folder)
    return training_rows(ex.withColumn("split", split_label(SEED, TRAIN_FRACTION, "line_id")), "line_id")


@dataclass
class SvmForest:
    model: PipelineModel
    examples: DataFrame

    def test_scores(self) -> DataFrame:
        return self.model.transform(self.examples.where(F.col("split") == "test"))


def train_classifier(spark: SparkSession, folder: str) -> SvmForest:
    """10 Gini trees, depth 5, 32 bins; indexers fitted on all examples."""
    ex = split_examples(spark, folder)
    model = fit_forest_classifier(
        ex.where(F.col("split") == "train"), index_rows=ex, max_categories=MAX_CATEGORIES,
        num_trees=10, max_depth=5, max_bins=32, seed=SEED,
    )
    return SvmForest(model, ex)


def classify_svm_lines(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Decoded predictions of the 10-tree forest for the held-out lines. The test
    error, nodes, tree weights and importances are written under ``report``, by
    default a new folder that the log names."""
    forest = train_classifier(spark, folder)
    scores = forest.test_scores()
    error = accuracy(scores, "prediction", "indexed_label").first()
    metrics = {"test_rows": error["rows"], "test_error": error["test_error"]}
    write_report(spark, metrics, report or new_run_dir(spark, "classify_svm_lines"), forest.model)
    return scores.select("line_id", "label", "predicted_label")


def classify_svm_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-tree feature importances of the LIBSVM forest classifier."""
    forest = train_classifier(spark, folder)
    path = inspect.save_model(last_stage(forest.model), new_run_dir(spark, "classify_svm_importance") + "/model")
    return inspect.feature_importance(inspect.model_nodes(spark, path))


def regress_svm_lines(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """20-tree regression forest of the label; predictions for the held-out
    lines. The test RMSE and the trees are written under ``report``, by default a new
    folder that the log names."""
    ex = split_examples(spark, folder)
    model = fit_forest_regressor(
        ex.where(F.col("split") == "train"), index_rows=ex, max_categories=MAX_CATEGORIES,
        num_trees=20, max_depth=5, max_bins=32, seed=SEED,
    )
    scored = model.transform(ex.where(F.col("split") == "test"))
    error = rmse(scored).first()
    metrics = {"test_rows": error["rows"], "test_rmse": error["rmse"]}
    write_report(spark, metrics, report or new_run_dir(spark, "regress_svm_lines"), model)
    return scored.select("line_id", "label", "prediction")
