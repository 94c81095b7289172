"""Best single split of a numeric target on one feature (a regression stump),
computed without gathering the data anywhere.

Rows are first reduced to per-value statistics ``(x, n, sum y, sum y^2)``. The
distinct values are cut into ranges at approximate quantiles (a bounded list of
edges), per-range totals give each range's offset, and a window inside each
range gives the running sums. So every task sees one range of distinct values,
and candidate thresholds (midpoints of consecutive distinct values) are scored
in parallel by their summed squared error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_split(df: DataFrame, x: Column | str, y: Column | str, *, values_per_range: int = 20000) -> DataFrame:
    """One row ``threshold, left_rows, right_rows, left_mean, right_mean`` for the
    threshold with the least squared error (ties to the smaller threshold); no
    row when ``x`` has fewer than two distinct values. Rows with null ``x`` are
    ignored."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    pts = df.select(xc.cast("double").alias("x"), yc.cast("double").alias("y")).where(F.col("x").isNotNull())
    stats = pts.groupBy("x").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("q")
    )
    stats = stats.persist()
    distinct = stats.count()
    ranges = max(1, min(4096, distinct // values_per_range + 1))
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        edges = stats.agg(F.percentile_approx("x", probs, 10000)).first()[0]
        edges = sorted(set(edges))
        rng = F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e < F.col("x")))
    else:
        rng = F.lit(0)
    stats = stats.withColumn("r", rng)
    w = Window.partitionBy("r").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wl = Window.partitionBy("r").orderBy("x")
    if ranges == 1:
        # Fewer than `values_per_range` distinct values: one range, no offsets.
        whole = Window.partitionBy("r")
        cum = stats.select(
            "x",
            F.sum("n").over(w).alias("ln"),
            F.sum("s").over(w).alias("ls"),
            F.sum("q").over(w).alias("lq"),
            F.lead("x").over(wl).alias("next_x"),
            F.sum("n").over(whole).alias("tn"),
            F.sum("s").over(whole).alias("ts"),
            F.sum("q").over(whole).alias("tq"),
        )
    else:
        per_range = stats.groupBy("r").agg(
            F.sum("n").alias("rn"), F.sum("s").alias("rs"), F.sum("q").alias("rq"), F.min("x").alias("rmin")
        )
        # At most `ranges` rows: a window over all of them is a bounded, single-task step.
        order = Window.orderBy("r")
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        offsets = per_range.select(
            "r",
            F.coalesce(F.sum("rn").over(before), F.lit(0)).alias("on"),
            F.coalesce(F.sum("rs").over(before), F.lit(0.0)).alias("os"),
            F.coalesce(F.sum("rq").over(before), F.lit(0.0)).alias("oq"),
            F.lead("rmin").over(order).alias("next_min"),
            F.sum("rn").over(everything).alias("tn"),
            F.sum("rs").over(everything).alias("ts"),
            F.sum("rq").over(everything).alias("tq"),
        )
        cum = stats.join(F.broadcast(offsets), "r").select(
            "x",
            (F.col("on") + F.sum("n").over(w)).alias("ln"),
            (F.col("os") + F.sum("s").over(w)).alias("ls"),
            (F.col("oq") + F.sum("q").over(w)).alias("lq"),
            F.coalesce(F.lead("x").over(wl), F.col("next_min")).alias("next_x"),
            "tn",
            "ts",
            "tq",
        )
    rn = F.col("tn") - F.col("ln")
    rs = F.col("ts") - F.col("ls")
    rq = F.col("tq") - F.col("lq")
    sse = (F.col("lq") - F.col("ls") * F.col("ls") / F.col("ln")) + (rq - rs * rs / rn)
    scored = cum.where(F.col("next_x").isNotNull()).select(
        ((F.col("x") + F.col("next_x")) / 2).alias("threshold"),
        F.col("ln").cast("bigint").alias("left_rows"),
        rn.cast("bigint").alias("right_rows"),
        (F.col("ls") / F.col("ln")).alias("left_mean"),
        (rs / rn).alias("right_mean"),
        sse.alias("sse"),
    )
    return scored.orderBy("sse", "threshold").limit(1).drop("sse")
