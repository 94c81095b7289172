"""Column profiles of wide text tables: means of the values that read as
numbers, distinct values, exact and approximate cardinality, a one-job profile
and approximate bin edges.

All per-column statistics for every column come out of a single aggregate
(one scan, map-side partial aggregation, a one-row result), then are turned
into one row per column with ``explode`` — the number of Spark jobs does not
grow with the number of columns. Exact distinct counts need one shuffle of the
distinct ``(column, value)`` pairs, pre-aggregated on the map side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbora.functions.text import number_or_null

# Digits of a summed decimal below and above the point that one number can fill; twelve more are left for the sum.
SUM_DIGITS = 26


def columns_of(df: DataFrame, columns: Sequence[str] | None, exclude: Sequence[str] = ()) -> list[str]:
    cols = list(columns) if columns is not None else list(df.columns)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return [c for c in cols if c not in set(exclude)]


def _rows_per_column(one_row: DataFrame, fields: list[tuple[str, dict[str, Column]]]) -> DataFrame:
    """Turn a one-row aggregate into one row per column."""
    items = [
        F.struct(F.lit(name).alias("column_name"), *[v.alias(k) for k, v in vals.items()])
        for name, vals in fields
    ]
    return one_row.select(F.inline(F.array(*items)))


def stack_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: ``keep..., column_name, value`` (value as text)."""
    items = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ]
    return df.select(*keep, F.inline(F.array(*items)))


def column_means(df: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """``(column_name, mean, numbers)``: the mean of the values that are numbers
    once trimmed, and how many there were; null mean when there are none.

    Values are summed as decimals and divided once, so row order and partitioning
    do not change a digit. A first pass finds each column's largest number, from which
    follows how many places its decimals need."""
    cols = columns_of(df, columns, exclude)
    largest = df.agg(*[F.max(F.abs(number_or_null(c))).alias(f"a{i}") for i, c in enumerate(cols)]).first() if cols else ()
    aggs = []
    for i, (c, top) in enumerate(zip(cols, largest, strict=True)):
        n = number_or_null(c)
        digits = math.floor(math.log10(top)) + 1 if top and math.isfinite(top) else 0
        places, power = SUM_DIGITS - digits, 1.0
        if 0 <= places <= 38:
            total = F.sum(n.cast(f"decimal(38,{places})")).cast("double")
        else:  # too large or too small for decimals: bring the largest number near 1
            power = float(f"1e{max(-300, min(300, digits))}")
            total = F.sum((n / power).cast("decimal(38,18)")).cast("double")
        aggs += [(F.try_divide(total, F.count(n)) * power).alias(f"m{i}"), F.count(n).alias(f"n{i}")]
    one = df.agg(*aggs)
    return _rows_per_column(
        one, [(c, {"mean": F.col(f"m{i}"), "numbers": F.col(f"n{i}")}) for i, c in enumerate(cols)]
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, rows)`` for every distinct exact text of each column,
    null included as its own value."""
    return stack_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def distinct_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, value, rows)`` for the distinct non-null values, as exact text."""
    cols = columns_of(df, columns)
    return value_counts(df, cols).where(F.col("value").isNotNull())


def _column_list(df: DataFrame, cols: list[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame(
        [(c, i) for i, c in enumerate(cols)], "column_name string, position int"
    )


def cardinality(
    df: DataFrame, columns: Sequence[str] | None = None, threshold: int = 100
) -> DataFrame:
    """``(column_name, distinct_values, has_null, encodable)``: exact distinct texts,
    null counted as one value, and whether that is at most ``threshold``."""
    cols = columns_of(df, columns)
    counts = value_counts(df, cols).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.max(F.col("value").isNull()).alias("has_null"),
    )
    return (
        _column_list(df, cols)
        .join(counts, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
            F.coalesce("has_null", F.lit(False)).alias("has_null"),
            (F.coalesce("distinct_values", F.lit(0)) <= threshold).alias("encodable"),
        )
    )


def approx_cardinality(
    df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01
) -> DataFrame:
    """``(column_name, estimate)``: HyperLogLog++ estimates of distinct non-null
    texts per column in one pass. Values are stacked and grouped by column, so
    each partition sends one sketch per column to the shuffle, never values."""
    cols = columns_of(df, columns)
    est = (
        stack_values(df, cols)
        .groupBy("column_name")
        .agg(F.approx_count_distinct("value", rsd).cast("double").alias("estimate"))
    )
    return (
        _column_list(df, cols)
        .join(est, "column_name", "left")
        .select("column_name", F.coalesce("estimate", F.lit(0.0)).alias("estimate"))
    )


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: position, nulls, numbers, others, distinct_values (null
    counted), mean of the numbers, min_length and max_length of the texts.

    Values are stacked to ``(column_name, value)`` and grouped per column, so
    each partition ships one small partial aggregate per column; the exact
    distinct count is a second aggregate over the distinct pairs.
    """
    cols = columns_of(df, columns)
    stacked = stack_values(df, cols)
    text = F.col("value")
    n = number_or_null(text)
    stats = stacked.groupBy("column_name").agg(
        F.count(F.when(text.isNull(), 1)).alias("nulls"),
        F.count(n).alias("numbers"),
        F.count(F.when(text.isNotNull() & n.isNull(), 1)).alias("others"),
        F.avg(n).alias("mean"),
        F.min(F.length(text)).alias("min_length"),
        F.max(F.length(text)).alias("max_length"),
    )
    distinct = cardinality(df, cols).select("column_name", "distinct_values")
    return (
        _column_list(df, cols)
        .join(stats, "column_name", "left")
        .join(distinct, "column_name", "left")
        .select(
            "column_name",
            "position",
            F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce("numbers", F.lit(0)).cast("bigint").alias("numbers"),
            F.coalesce("others", F.lit(0)).cast("bigint").alias("others"),
            "distinct_values",
            "mean",
            F.col("min_length").cast("int").alias("min_length"),
            F.col("max_length").cast("int").alias("max_length"),
        )
    )


def bin_edges(
    df: DataFrame, columns: Sequence[str], bins: int = 32, accuracy: int = 10000
) -> DataFrame:
    """``(column_name, bin, edge)``: approximate quantiles at ``bin / bins`` for
    bin 1..bins-1 of the values that are numbers (relative rank error about
    ``1 / accuracy``), from one aggregate of mergeable sketches."""
    cols = columns_of(df, columns)
    probs = [b / bins for b in range(1, bins)]
    one = df.agg(
        *[
            F.percentile_approx(number_or_null(c), probs, accuracy).alias(f"q{i}")
            for i, c in enumerate(cols)
        ]
    )
    per_column = _rows_per_column(one, [(c, {"edges": F.col(f"q{i}")}) for i, c in enumerate(cols)])
    return per_column.where(F.col("edges").isNotNull()).select(
        "column_name",
        F.posexplode("edges").alias("pos", "edge"),
    ).select("column_name", (F.col("pos") + 1).cast("int").alias("bin"), "edge")
