"""Left outer equi-join that stays balanced when one key holds a large share
of the left rows.

Hot keys are found with one pre-aggregated count per key; only keys holding
more than ``1 / hot_parts`` of all left rows qualify, so at most ``hot_parts``
keys come back to the driver. Left rows of a hot key are spread over
``salt_buckets`` salts by a hash of the row (repeatable on retry), and the right
rows of that key are copied once per salt; every other key joins with salt 0.
The join keys are then ``(key, salt)``, so no single task receives all rows of a
hot key. Adaptive execution may still pick a broadcast join for a small right
side; nothing is forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, *, hot_parts: int = 64) -> list:
    """Keys with more than ``1 / hot_parts`` of the rows (at most ``hot_parts`` keys)."""
    total = df.count()
    if total == 0:
        return []
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [r[key] for r in counts.where(F.col("n") * hot_parts > total).select(key).collect()]


def salted_left(left: DataFrame, key: str, hot: list, salt_buckets: int = 32) -> DataFrame:
    """``left`` with ``_salt``: a hash of the whole row for hot keys (repeatable
    on retry), 0 for every other key."""
    is_hot = F.col(key).isin(hot)
    salt = F.when(is_hot, F.pmod(F.xxhash64(*left.columns), F.lit(salt_buckets))).otherwise(F.lit(0))
    return left.withColumn("_salt", salt.cast("int"))


def salted_right(right: DataFrame, key: str, hot: list, salt_buckets: int = 32) -> DataFrame:
    """``right`` with ``_salt``: rows of hot keys copied once per salt, others salt 0."""
    salts = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    return right.withColumn("_salt", F.explode(salts))


def prepared_right(right: DataFrame, key: str, hot: list, *, salt_buckets: int = 32, partitions: int | None = None) -> DataFrame:
    """The salted right side hash-partitioned on ``(key, _salt)``, sorted by them
    and persisted, for joining many left inputs (such as the micro-batches of a
    stream): each join then shuffles and sorts only its left rows. The layout
    uses ``spark.sql.shuffle.partitions`` unless ``partitions`` is given."""
    spark = right.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return salted_right(right, key, hot, salt_buckets).repartition(n, key, "_salt").sortWithinPartitions(key, "_salt").persist()


def join_prepared(
    left: DataFrame, prepared: DataFrame, key: str, hot: list, *, salt_buckets: int = 32
) -> DataFrame:
    """``left`` left-joined to a side made by ``prepared_right`` with the same
    ``hot`` keys and ``salt_buckets``; columns as in ``left_join``."""
    right_cols = [c for c in prepared.columns if c not in (key, "_salt")]
    left_cols = [c for c in left.columns if c != key]
    overlap = set(left_cols) & set(right_cols)
    if overlap:
        raise ValueError(f"columns on both sides: {sorted(overlap)}")
    salted = salted_left(left, key, hot, salt_buckets)
    return salted.join(prepared, [key, "_salt"], "left").select(key, *left_cols, *right_cols)


def left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    salt_buckets: int = 32,
    hot_parts: int = 64,
    hot: list | None = None,
) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``: unmatched left rows keep null
    right columns, repeated right keys multiply rows, null keys never match.
    The key appears once, followed by the other left then right columns."""
    if hot is None:
        hot = hot_keys(left, key, hot_parts=hot_parts) if salt_buckets > 1 else []
    right_cols = [c for c in right.columns if c != key]
    left_cols = [c for c in left.columns if c != key]
    overlap = set(left_cols) & set(right_cols)
    if overlap:
        raise ValueError(f"columns on both sides: {sorted(overlap)}")
    if not hot:
        return left.join(right, key, "left").select(key, *left_cols, *right_cols)
    salted = salted_left(left, key, hot, salt_buckets)
    return salted.join(salted_right(right, key, hot, salt_buckets), [key, "_salt"], "left").select(
        key, *left_cols, *right_cols
    )


def join_coverage(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """How ``left`` meets ``right`` on ``key``, from per-key counts only (no row
    join): sale_rows, matched_rows, unmatched_rows, joined_rows, parcels and
    top_parcel_rows (rows of the most frequent left key)."""
    lk = left.groupBy(key).agg(F.count(F.lit(1)).alias("ln"))
    rk = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rn"))
    both = lk.join(rk, key, "left")
    matched = F.col(key).isNotNull() & F.col("rn").isNotNull()
    return both.agg(
        F.coalesce(F.sum("ln"), F.lit(0)).cast("bigint").alias("sale_rows"),
        F.coalesce(F.sum(F.when(matched, F.col("ln"))), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce(F.sum(F.when(~matched, F.col("ln"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.coalesce(
            F.sum(F.col("ln") * F.when(matched, F.col("rn")).otherwise(F.lit(1))), F.lit(0)
        ).cast("bigint").alias("joined_rows"),
        F.count(F.col(key)).cast("bigint").alias("parcels"),
        F.coalesce(F.max("ln"), F.lit(0)).cast("bigint").alias("top_parcel_rows"),
    )
