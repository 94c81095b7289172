"""How far the values of groups of rows depart from those of reference rows.

The distance is the largest difference between cumulative shares (the
Kolmogorov-Smirnov statistic). Rows are counted by value first, so a frequent value
costs no more than a rare one. Spark then partitions the columns' values into ranges of
about equal numbers of counts, and shares are summed up range by range, each in a task of its
own: a column with a different value in every row is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbora.functions.text import lenient_number

# About how many counts a range holds, and the least number of ranges.
RANGE_ROWS = 100_000
LEAST_RANGES = 64


def value_drift(df: DataFrame, columns: Sequence[str], group: Column, *, ranges: int | None = None) -> DataFrame:
    """One row per group and column: ``group``, ``column_name``, ``rows``,
    ``null_share`` and ``distance``, the largest absolute difference, over all values
    v, between the group's share of rows with a value of at most v and that of the
    reference rows, which are those whose ``group`` is null. Without reference rows the distance
    is null.

    Text is read leniently: null is 0.0, a number its value, other text 1.0."""
    kinds = dict(df.dtypes)
    number = {
        c: lenient_number(c) if kinds[c] == "string" else F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns
    }
    items = [F.struct(F.lit(i).alias("slot"), number[c].alias("value"), F.isnull(c).alias("missing")) for i, c in enumerate(columns)]
    counts = (
        df.select(group.cast("string").alias("group"), F.inline(F.array(*items)))
        .groupBy("slot", "value", "group")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("missing").alias("nulls"))
        .checkpoint()
    )
    # Between two values of a group only the reference's share grows, so the largest
    # difference lies at one of the group's values or just before it.
    # Which of equally good cuts Spark takes may differ between runs, so they are kept.
    ranges = ranges or max(LEAST_RANGES, counts.count() // RANGE_ROWS)
    ranged = counts.repartitionByRange(ranges, "slot", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    is_reference = F.col("group").isNull()
    reference = F.coalesce(F.when(is_reference, F.col("n")), F.lit(0))

    sums = ranged.groupBy("slot", "range", "group").agg(F.sum("n").alias("n")).checkpoint()
    totals = sums.groupBy("slot", "group").agg(F.sum("n").alias("n"))
    totals = totals.select("slot", "group", F.col("n").alias("rows"), F.sum(reference).over(Window.partitionBy("slot")).alias("reference_rows"))
    # What earlier ranges hold enters a range as rows without a value, which sort first.
    by_range = Window.orderBy("range").rangeBetween(Window.unboundedPreceding, -1)
    own_earlier = sums.where(~is_reference).withColumn("n", F.sum("n").over(by_range.partitionBy("slot", "group")))
    reference_earlier = sums.groupBy("slot", "range").agg(F.sum(reference).alias("n"))
    reference_earlier = reference_earlier.withColumn("n", F.sum("n").over(by_range.partitionBy("slot")))
    earlier = own_earlier.unionByName(reference_earlier, allowMissingColumns=True)

    ordered = Window.partitionBy("slot", "range").orderBy("value")
    until = (Window.unboundedPreceding, Window.currentRow)
    # One range to a task: what a task sorts stays small however many counts there are.
    shares = (
        ranged.unionByName(earlier, allowMissingColumns=True)
        .repartitionById(ranges, "range")
        .withColumns({
            "own": F.sum("n").over(Window.partitionBy("slot", "range", "group").orderBy("value").rowsBetween(*until)),
            "reference": F.sum(reference).over(ordered.rangeBetween(*until)),
            "reference_here": F.sum(reference).over(ordered.rangeBetween(Window.currentRow, Window.currentRow)),
        })
        .where(~is_reference & F.col("value").isNotNull())
        .join(F.broadcast(totals), ["slot", "group"])
    )
    own, other = F.col("own"), F.col("reference")
    gap = lambda a, b: F.abs(a / F.col("rows") - F.try_divide(b, F.col("reference_rows")))
    distance = F.greatest(gap(own, other), gap(own - F.col("n"), other - F.col("reference_here")))
    names = F.array(*[F.lit(c) for c in columns])
    return shares.groupBy("group", "slot").agg(
        F.sum("n").alias("rows"), (F.sum("nulls") / F.sum("n")).alias("null_share"), F.max(distance).alias("distance")
    ).select("group", F.get(names, F.col("slot")).alias("column_name"), "rows", "null_share", "distance")
