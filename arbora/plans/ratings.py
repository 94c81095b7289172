"""Comma-separated rating files (a header per file, the rating code last):
validation, parsing and the 10-tree, 100-bin forest classifier.

Input: ``rating_lines`` (line_id, file_name, line). The header is the line
with the smallest line_id; every copy of it is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.functions.hashing import split_label
from arbora.learn import inspect
from arbora.learn.forest import fit_forest_classifier, last_stage, training_rows
from arbora.learn.metrics import accuracy
from arbora.learn.report import write_report
from arbora.sources.delimited import check_labeled_lines, header_line, parse_labeled_lines
from arbora.sources.tables import read_table
from arbora.plans import sqltext as sql
from arbora.workspace import new_run_dir

SEED = 123
TRAIN_FRACTION = 0.7
MAX_CATEGORIES = 100


def _fields(x: str) -> str:
    return f"string_split(regexp_replace({sql.trimmed(x)}, ',+$', ''), ',')"


def _trimmed_is_number(x: str) -> str:
    return f"regexp_full_match({sql.trimmed(x)}, '{sql.NUMBER_RE}')"


# Reference SQL for the jobs below (tables as views under their names).
CHECK_RATING_LINES_SQL = rf"""
WITH h AS (SELECT line AS header FROM rating_lines ORDER BY line_id LIMIT 1),
     w AS (SELECT len({_fields('header')}) - 1 AS width, header FROM h),
     l AS (SELECT r.file_name, r.line, r.line = w.header AS is_header, w.width,
                  {_fields('r.line')} AS f FROM rating_lines r CROSS JOIN w),
     p AS (SELECT *, f[width + 1] AS label_text,
                  list_concat(f[1:width], f[width + 2:]) AS feats FROM l)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE NOT is_header) AS data_lines,
       CAST(coalesce(sum(CASE WHEN NOT is_header THEN
            len(list_filter(feats, lambda x: {sql.trimmed('x')} = '')) END), 0) AS BIGINT) AS blank_fields,
       count(*) FILTER (WHERE NOT is_header AND regexp_matches(line,
            '^[\x00-\x20]|[\x00-\x20]$|[\x00-\x20],|,[\x00-\x20]')) AS padded_lines,
       count(*) FILTER (WHERE NOT is_header AND (
            label_text IS NULL OR {sql.trimmed('label_text')} = '' OR NOT {_trimmed_is_number('label_text')}
            OR len(feats) > width
            OR len(list_filter(feats, lambda x: {sql.trimmed('x')} <> '' AND NOT {_trimmed_is_number('x')})) > 0
       )) AS bad_lines
FROM p GROUP BY file_name
"""


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_lines")


def parse_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled sparse examples, label last; malformed data lines fail the job."""
    lines = rating_lines(spark, folder)
    return parse_labeled_lines(lines, header_line(lines), label_position=-1, delimiter=",")


def check_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, header copies, data lines, blank fields, padded and bad lines."""
    lines = rating_lines(spark, folder)
    return check_labeled_lines(lines, header_line(lines), group="file_name", label_position=-1, delimiter=",")


def train_rating_lines_forest(spark: SparkSession, folder: str):
    """The fitted rating-file forest pipeline and its split examples."""
    ex = parse_rating_lines(spark, folder).withColumn("split", split_label(SEED, TRAIN_FRACTION, "line_id"))
    ex = training_rows(ex, "line_id")
    train = ex.where(F.col("split") == "train")
    # A tree can have no more categories in a slot than it has training rows.
    model = fit_forest_classifier(
        train, index_rows=ex, max_categories=min(MAX_CATEGORIES, train.count()),
        num_trees=10, max_depth=5, max_bins=100, seed=SEED,
    )
    return model, ex


def classify_rating_lines(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """10-tree, depth-5, 100-bin forest of the rating code; slots with at most
    100 values categorical; decoded predictions for the held-out lines. The test
    error, nodes, tree weights and importances are written under ``report``, by
    default a new folder that the log names."""
    model, ex = train_rating_lines_forest(spark, folder)
    test = model.transform(ex.where(F.col("split") == "test"))
    error = accuracy(test, "prediction", "indexed_label").first()
    metrics = {"test_rows": error["rows"], "test_error": error["test_error"]}
    write_report(spark, metrics, report or new_run_dir(spark, "classify_rating_lines"), model)
    return test.select("line_id", "label", "predicted_label")


def rating_lines_forest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every node of every tree of the rating-file forest, read from its saved copy."""
    model, _ = train_rating_lines_forest(spark, folder)
    path = inspect.save_model(last_stage(model), new_run_dir(spark, "rating_lines_forest_nodes") + "/model")
    return inspect.model_nodes(spark, path)
