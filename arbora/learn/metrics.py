"""Evaluation metrics as one-row DataFrames (one aggregate each).

An empty input gives ``rows = 0`` and a null metric instead of NaN or an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.when(den > 0, num / den)


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """``rows, correct, accuracy, test_error``: share of rows whose prediction
    equals the label, and 1 minus that."""
    hit = (F.col(prediction).cast("double") == F.col(label).cast("double"))
    out = df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(hit, 1)).alias("correct"))
    acc = _ratio(F.col("correct").cast("double"), F.col("rows"))
    return out.select("rows", "correct", acc.alias("accuracy"), (1 - acc).alias("test_error"))


def overall_precision(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """``rows, correct, precision``: micro-averaged precision over all classes,
    which equals accuracy (exact-match share)."""
    a = accuracy(df, prediction, label)
    return a.select("rows", "correct", F.col("accuracy").alias("precision"))


def rmse(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """``rows, rmse``: root mean squared error."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    out = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("sse"))
    return out.select("rows", F.sqrt(_ratio(F.col("sse"), F.col("rows"))).alias("rmse"))


def regression_summary(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """``rows, rmse, correct, precision`` in one aggregate: the error of a
    regressor and the exact-match share that a class metric would report."""
    p = F.col(prediction).cast("double")
    y = F.col(label).cast("double")
    out = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((p - y) * (p - y)).alias("sse"),
        F.count(F.when(p == y, 1)).alias("correct"),
    )
    return out.select(
        "rows",
        F.sqrt(_ratio(F.col("sse"), F.col("rows"))).alias("rmse"),
        "correct",
        _ratio(F.col("correct").cast("double"), F.col("rows")).alias("precision"),
    )


def confusion(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("rows"))


def split_report(
    scored: DataFrame, *, split: str = "split", prediction: str = "prediction", label: str = "label",
    metric: str = "accuracy",
) -> DataFrame:
    """Per part of a split (``train``, ``test``): rows and the metric, in one
    aggregate over the scored rows of both parts."""
    p = F.col(prediction).cast("double")
    y = F.col(label).cast("double")
    parts = scored.sparkSession.createDataFrame([("train",), ("test",)], f"{split} string")
    if metric == "accuracy":
        stat = F.count(F.when(p == y, 1)).cast("double")
    elif metric == "rmse":
        stat = F.sum((p - y) * (p - y))
    else:
        raise ValueError(f"unknown metric {metric}")
    agg = scored.groupBy(split).agg(F.count(F.lit(1)).alias("rows"), stat.alias("stat"))
    value = _ratio(F.col("stat"), F.col("rows"))
    if metric == "rmse":
        value = F.sqrt(value)
    return parts.join(agg, split, "left").select(
        split, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), value.alias("metric")
    )
