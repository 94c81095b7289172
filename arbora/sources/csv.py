"""Headered CSV folders as all-text tables, and the matching writer.

Reading: names come from the header, nothing is typed, lines whose field count
differs from the header's are dropped, an empty field is null and values keep
their spaces and tabs. Column pruning inside the parser is switched off so that
which lines count as malformed does not depend on the columns a query selects.
Quotes follow RFC 4180 (a quote inside a quoted value is doubled).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_COMMON = {"header": "true", "quote": '"', "escape": '"'}


def read_csv_text(
    spark: SparkSession, path: str | list[str], *, sep: str = ",", multiline: bool = False
) -> DataFrame:
    """Read headered CSV files or folders as nullable strings, dropping malformed lines.

    ``multiline`` allows quoted values that span lines, at the cost of reading
    each file in one task.
    """
    reader = spark.read.options(**_COMMON).options(
        sep=sep,
        mode="DROPMALFORMED",
        columnPruning="false",
        inferSchema="false",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        multiLine="true" if multiline else "false",
    )
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, *, sep: str = ",", mode: str = "errorifexists") -> str:
    """Write ``df`` as a headered CSV folder, values byte for byte (no trimming).

    Returns ``"written"``, or ``"exists"`` when the target is already there and
    ``mode`` is ``errorifexists``; other errors propagate.
    """
    writer = df.write.options(**_COMMON).options(
        sep=sep,
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        escapeQuotes="true",
    )
    try:
        writer.mode(mode).csv(path)
    except AnalysisException as err:
        if mode == "errorifexists" and "PATH_ALREADY_EXISTS" in (err.getCondition() or str(err)):
            return "exists"
        raise
    return "written"
