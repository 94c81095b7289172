"""LIBSVM text lines (``label index:value ...``) as labelled sparse examples.

Lines are parsed with native array expressions, one row per line, so the work
spreads over the input partitions with no shuffle. Each intermediate (trimmed
text, tokens, index and value texts) is its own projection, so it is computed
once per line. Blank lines and ``#`` comment lines are skipped; every other line
must be well formed or the job fails with the offending text in the message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.functions.text import is_number, trim_control
from arbora.functions.vectors import sparse_vector


def _valid_token(p: Column) -> Column:
    """``index:value`` with a 1-based integer index and a number."""
    idx = F.substring_index(p, ":", 1)
    val = F.substring_index(p, ":", -1)
    return (
        (F.length(idx) > 0)
        & (F.translate(idx, "0123456789", "") == "")
        & (F.coalesce(idx.try_cast("int"), F.lit(0)) >= 1)
        & F.coalesce(is_number(val), F.lit(False))
        & (F.concat(idx, F.lit(":"), val) == p)
    )


def _stages(lines: DataFrame, line: str) -> DataFrame:
    t = lines.withColumn("_t", trim_control(F.col(line)))
    t = t.withColumn("_kept", (F.col("_t") != "") & ~F.col("_t").startswith("#"))
    t = t.withColumn("_tokens", F.split("_t", r"[\x00-\x20]+"))
    t = t.withColumn("_label_token", F.get("_tokens", 0)).withColumn(
        "_pairs", F.slice("_tokens", 2, F.greatest(F.size("_tokens") - 1, F.lit(0)))
    )
    t = t.withColumn("_indices", F.transform("_pairs", lambda p: F.substring_index(p, ":", 1).try_cast("int") - 1))
    t = t.withColumn("_values", F.transform("_pairs", lambda p: F.substring_index(p, ":", -1).try_cast("double")))
    return t.withColumn(
        "_label", F.when(F.coalesce(is_number("_label_token"), F.lit(False)), F.col("_label_token").try_cast("double"))
    )


def _problem(width: int | None) -> Column:
    unordered = F.array_sort(F.array_distinct("_indices")) != F.col("_indices")
    problem = (
        F.when(F.col("_label").isNull(), F.lit("label is not a number"))
        .when(F.exists("_pairs", lambda p: ~_valid_token(p)), F.lit("token is not index:value"))
        .when(unordered, F.lit("indices are not strictly ascending"))
    )
    if width is not None:
        problem = problem.when(
            F.coalesce(F.array_max("_indices"), F.lit(-1)) >= width, F.lit("index beyond the vector width")
        )
    return problem


def svm_width(lines: DataFrame, line: str = "line") -> int:
    """Largest 1-based index over the kept lines (0 when there is none)."""
    row = _stages(lines, line).where("_kept").agg(F.max(F.array_max("_indices") + 1).alias("w")).first()
    return int(row["w"] or 0)


def parse_svm_lines(
    lines: DataFrame,
    *,
    width: int | None = None,
    line_id: str = "line_id",
    line: str = "line",
) -> DataFrame:
    """Parse LIBSVM lines into ``(line_id, label double, features vector)``.

    Index ``i`` is stored at slot ``i - 1``; runs of white space separate like
    one. ``width`` fixes the vector size; when omitted it is the largest index
    in the table, found with one extra aggregate pass (a stream must pass it).
    """
    if width is None:
        width = svm_width(lines, line)
    staged = _stages(lines, line).where("_kept").withColumn("_problem", _problem(width))
    checked = F.when(
        F.col("_problem").isNotNull(),
        F.raise_error(F.concat(F.lit("bad LIBSVM line ("), F.col("_problem"), F.lit("): "), F.col("_t"))),
    )
    return staged.select(
        F.col(line_id).alias("line_id"),
        F.coalesce(checked.cast("double"), F.col("_label")).alias("label"),
        sparse_vector(width, F.col("_indices"), F.col("_values")).alias("features"),
    )


def check_svm_lines(lines: DataFrame, *, line_id: str = "line_id", line: str = "line") -> DataFrame:
    """One-row validation summary of LIBSVM lines, in a single aggregate pass.

    ``lines`` all rows; ``examples`` lines kept; ``skipped`` blank or comment
    lines; ``width`` largest index; ``labels`` distinct label values as numbers;
    ``explicit_zeros`` tokens whose value is 0; ``repeated_lines`` kept lines
    whose exact text already occurred on an earlier line.
    """
    kept = F.col("_kept")
    zeros = F.size(F.filter("_values", lambda v: v == 0.0))
    return _stages(lines, line).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(kept, 1)).alias("examples"),
        F.count(F.when(~kept, 1)).alias("skipped"),
        F.coalesce(F.max(F.when(kept, F.array_max("_indices") + 1)), F.lit(0)).cast("int").alias("width"),
        F.count_distinct(F.when(kept, F.col("_label"))).alias("labels"),
        F.coalesce(F.sum(F.when(kept, zeros)), F.lit(0)).cast("bigint").alias("explicit_zeros"),
        (F.count(F.when(kept, 1)) - F.count_distinct(F.when(kept, F.col(line)))).alias("repeated_lines"),
    )


def read_svm_text(spark: SparkSession, path: str | list[str], *, width: int | None = None) -> DataFrame:
    """Read LIBSVM text files as ``(line_id, label, features)``; blank and
    comment lines are skipped and ``line_id`` numbers the lines of the read."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
    return parse_svm_lines(lines, width=width)
