"""Delimited numeric text with a header, read as labelled sparse examples.

The header is given as text (for a table of lines, the line with the smallest
id). Every line equal to the header is dropped, so folders of part files that
each repeat the header read cleanly. Each other line is trimmed, split on the
delimiter and stripped of trailing empty fields. The label sits at a fixed
position; the remaining fields fill slots ``0..width-1`` where ``width`` is the
header's field count minus one. Blank fields are absent (read as 0.0), any
other field must be a number. Malformed lines fail the job by default.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.functions.text import is_number, trim_control
from arbora.functions.vectors import sparse_vector

_EDGE = "[\\x00-\\x20]"


def _java_quote(delimiter: str) -> str:
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in delimiter)


def header_line(lines: DataFrame, *, line_id: str = "line_id", line: str = "line") -> str:
    """The text of the line with the smallest id (one aggregate, one value back)."""
    row = lines.agg(F.min_by(F.col(line), F.col(line_id)).alias("h")).first()
    if row is None or row["h"] is None:
        raise ValueError("no header line: the table is empty")
    return row["h"]


def header_fields(header: str, delimiter: str = ",", regex: bool = False) -> list[str]:
    """Header names as the parser sees them: trimmed line, split, trailing empties dropped."""
    text = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", header)
    fields = re.split(delimiter if regex else re.escape(delimiter), text)
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def _layout(header: str, label_position: int, delimiter: str, regex: bool) -> tuple[int, int]:
    n = len(header_fields(header, delimiter, regex))
    if n < 1:
        raise ValueError("the header has no fields")
    label_index = n + label_position if label_position < 0 else label_position
    if not 0 <= label_index < n:
        raise ValueError(f"label position {label_position} is outside the header's {n} fields")
    return label_index, n - 1


def _staged(
    lines: DataFrame, line: str, header: str, label_position: int, delimiter: str, regex: bool
) -> DataFrame:
    """Add the parsing steps as columns, one projection each, so every step
    (split, field list, trimmed entries) is computed once per line."""
    label_index, width = _layout(header, label_position, delimiter, regex)
    pattern = delimiter if regex else _java_quote(delimiter)
    t = lines.withColumn("_is_header", F.col(line) == F.lit(header))
    # Trailing empty fields are dropped: strip trailing delimiters, then split.
    t = t.withColumn("_fields", F.split(F.regexp_replace(trim_control(F.col(line)), f"(?:{pattern})+$", ""), pattern, -1))
    t = t.withColumn("_label_text", trim_control(F.get("_fields", label_index))).withColumn(
        "_features", F.concat(F.slice("_fields", 1, label_index), F.slice("_fields", label_index + 2, 2**30))
    )
    t = t.withColumn("_entries", F.transform("_features", lambda x, i: F.struct(i.alias("i"), trim_control(x).alias("t"))))
    t = t.withColumn("_present", F.filter("_entries", lambda e: e["t"] != ""))
    problem = (
        F.when(F.col("_label_text").isNull() | (F.col("_label_text") == ""), F.lit("missing or blank label"))
        .when(~is_number("_label_text"), F.lit("label is not a number"))
        .when(F.size("_features") > width, F.lit("more fields than the header"))
        .when(F.exists("_present", lambda e: ~is_number(e["t"])), F.lit("field is not a number"))
    )
    return t.select(
        "*",
        problem.alias("_problem"),
        F.col("_label_text").try_cast("double").alias("_label"),
        F.transform("_present", lambda e: e["i"]).alias("_indices"),
        F.transform("_present", lambda e: e["t"].try_cast("double")).alias("_values"),
        F.size(F.filter("_entries", lambda e: e["t"] == "")).alias("_blank"),
        F.col(line).rlike(f"^{_EDGE}|{_EDGE}$|{_EDGE}{pattern}|{pattern}{_EDGE}").alias("_padded"),
    )


def parse_labeled_lines(
    lines: DataFrame,
    header: str,
    *,
    label_position: int = -1,
    delimiter: str = ",",
    regex: bool = False,
    on_error: str = "fail",
    line_id: str = "line_id",
    line: str = "line",
) -> DataFrame:
    """Parse delimited lines into ``(line_id, label double, features vector)``.

    ``label_position`` counts from the end when negative. ``delimiter`` is
    literal unless ``regex`` is set. ``on_error`` is ``"fail"`` (the job stops
    on the first malformed line) or ``"drop"`` (malformed lines are left out).
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    _, width = _layout(header, label_position, delimiter, regex)
    data = _staged(lines.where(F.col(line) != F.lit(header)), line, header, label_position, delimiter, regex)
    if on_error == "drop":
        data = data.where(F.col("_problem").isNull())
        label = F.col("_label")
    else:
        label = F.coalesce(
            F.when(
                F.col("_problem").isNotNull(),
                F.raise_error(F.concat(F.lit("bad data line ("), F.col("_problem"), F.lit("): "), F.col(line))),
            ).cast("double"),
            F.col("_label"),
        )
    return data.select(
        F.col(line_id).alias("line_id"),
        label.alias("label"),
        sparse_vector(width, F.col("_indices"), F.col("_values")).alias("features"),
    )


def check_labeled_lines(
    lines: DataFrame,
    header: str,
    *,
    group: str = "file_name",
    label_position: int = -1,
    delimiter: str = ",",
    regex: bool = False,
    line: str = "line",
) -> DataFrame:
    """Per-file counts before parsing: ``lines``, ``header_lines``, ``data_lines``,
    ``blank_fields`` (empty feature fields), ``padded_lines`` (white space at an
    end or around a field) and ``bad_lines`` (lines the parser would reject)."""
    staged = _staged(lines, line, header, label_position, delimiter, regex)
    data = ~F.col("_is_header")
    return staged.groupBy(group).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_is_header"), 1)).alias("header_lines"),
        F.count(F.when(data, 1)).alias("data_lines"),
        F.coalesce(F.sum(F.when(data, F.col("_blank"))), F.lit(0)).cast("bigint").alias("blank_fields"),
        F.count(F.when(data & F.col("_padded"), 1)).alias("padded_lines"),
        F.count(F.when(data & F.col("_problem").isNotNull(), 1)).alias("bad_lines"),
    )


def read_labeled_text(
    spark: SparkSession,
    path: str | list[str],
    *,
    label_position: int = -1,
    delimiter: str = ",",
    regex: bool = False,
    on_error: str = "fail",
) -> DataFrame:
    """Read delimited text files that each start with the same header (such as
    a CSV folder written in parts) as ``(line_id, label, features)``.

    The header is the first line the reader returns; every copy of it, in
    every file, is dropped. ``line_id`` numbers lines within the read and
    repeats for the same files and split settings.
    """
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
    first = lines.select("line").first()
    if first is None:
        raise ValueError(f"no lines under {path}")
    return parse_labeled_lines(
        lines, first["line"], label_position=label_position, delimiter=delimiter, regex=regex, on_error=on_error
    )
