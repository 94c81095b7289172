"""Label and feature-slot indexing, with the fitted maps exposed as tables.

Labels are numbered by frequency, most frequent first, ties by label text
(Spark's ``StringIndexer`` with ``frequencyDesc``). A vector slot with at most
``max_categories`` distinct values is categorical; its values are re-coded with
0.0 first when present, then ascending (Spark's ``VectorIndexer``).
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorIndexer, VectorIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def fit_label_indexer(
    df: DataFrame, label: str = "label", output: str = "indexed_label", handle_invalid: str = "error"
) -> StringIndexerModel:
    return StringIndexer(
        inputCol=label, outputCol=output, stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    ).fit(df)


def fit_slot_indexer(
    df: DataFrame,
    max_categories: int,
    features: str = "features",
    output: str = "indexed_features",
    handle_invalid: str = "error",
) -> VectorIndexerModel:
    return VectorIndexer(
        inputCol=features, outputCol=output, maxCategories=max_categories, handleInvalid=handle_invalid
    ).fit(df)


def label_index_table(df: DataFrame, label: str) -> DataFrame:
    """``(label, rows, label_index)`` for the non-null labels, as exact text.

    After the count there is one row per class, so ranking them in one window
    is a small, bounded step.
    """
    counts = (
        df.where(F.col(label).isNotNull())
        .groupBy(F.col(label).cast("string").alias(label))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rank = Window.orderBy(F.col("rows").desc(), F.col(label).asc())
    return counts.select(label, "rows", (F.row_number().over(rank) - 1).cast("double").alias("label_index"))


def slot_category_table(spark: SparkSession, model: VectorIndexerModel) -> DataFrame:
    """``(slot, value, code)`` for every categorical slot of a fitted slot indexer
    (at most ``slots x max_categories`` rows, held by the model itself)."""
    rows = [
        (int(slot), float(value), int(code))
        for slot, mapping in model.categoryMaps.items()
        for value, code in mapping.items()
    ]
    return spark.createDataFrame(rows, "slot int, value double, code int")


def max_slot_categories(df: DataFrame, max_categories: int, features: str = "features") -> int:
    """Largest number of categories among the categorical slots (0 when none)."""
    model = fit_slot_indexer(df, max_categories, features)
    return max((len(m) for m in model.categoryMaps.values()), default=0)
