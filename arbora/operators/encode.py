"""Category dictionaries: fit on one table, encode and decode any other.

A column is encoded when its distinct exact texts, null counted as one value,
number at most ``threshold``. Its codes are ``0..k-1`` in ascending code-point
order of the non-null texts, so they do not depend on row order or
partitioning; null gets no code, and an all-null column is encoded with k = 0.

Fitting: an optional HyperLogLog screen drops clearly high-cardinality columns
in one scan with no value shuffle (a column with at most ``threshold`` values
cannot estimate above twice that), then the surviving columns are counted
exactly. The dictionary itself is bounded by ``columns x threshold`` entries, so
it is held on the driver and applied as literal maps inside one projection:
no join, no shuffle, whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbora.operators.profile import approx_cardinality, columns_of, value_counts
from arbora.sources.csv import write_csv
from arbora.sources.tables import as_frame
from arbora.workspace import path_exists

DICTIONARY_SCHEMA = "column_name string, code int, value string"


@dataclass
class CategoryDictionary:
    """Encoded columns (input order) and, for each, its values in code order."""

    values: dict[str, list[str]]
    distinct_values: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.values)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """``(column_name, code, value)``, one row per code."""
        rows = [(c, i, v) for c, vals in self.values.items() for i, v in enumerate(vals)]
        return spark.createDataFrame(rows, DICTIONARY_SCHEMA)

    def code_map(self, column: str):
        vals = self.values[column]
        if not vals:
            return None
        return F.create_map(*[x for i, v in enumerate(vals) for x in (F.lit(v), F.lit(i))])


def fit_dictionary(
    df: DataFrame | str,
    columns: Sequence[str] | None = None,
    *,
    threshold: int = 100,
    exclude: Sequence[str] = (),
    screen: bool = True,
) -> CategoryDictionary:
    """Fit the code dictionary of every column with at most ``threshold`` values.

    With ``screen`` (the default) one HyperLogLog pass keeps the columns whose
    estimate is at most about twice the threshold; without it one exact count
    per column does (and every column's exact count is kept). Either way the
    surviving columns hold a bounded number of values, and one more query
    counts and ranks them exactly. ``df`` is a DataFrame or the name of a view
    or table.
    """
    df = as_frame(df)
    cols = columns_of(df, columns, exclude)
    exact: dict[str, int] = {}
    if not cols:
        return CategoryDictionary({}, {})
    if screen:
        est = {r["column_name"]: r["estimate"] for r in approx_cardinality(df, cols).collect()}
        candidates = [c for c in cols if est[c] <= 2 * threshold + 2]
    else:
        per_column = value_counts(df, cols).groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
        exact = {r["column_name"]: r["n"] for r in per_column.collect()}
        candidates = [c for c in cols if exact.get(c, 0) <= threshold]
    if not candidates:
        return CategoryDictionary({}, exact)
    by_column = Window.partitionBy("column_name")
    ranked = value_counts(df, candidates).select(
        "column_name",
        "value",
        F.count(F.lit(1)).over(by_column).alias("n"),
        (F.row_number().over(by_column.orderBy(F.col("value").asc_nulls_last())) - 1).alias("code"),
    )
    # Only admitted columns send their values to the driver; a rejected one
    # sends a single row carrying its exact count.
    rows = ranked.where((F.col("n") <= threshold) | (F.col("code") == 0)).collect()
    distinct = {r["column_name"]: r["n"] for r in rows}
    admitted = [c for c in candidates if distinct.get(c, 0) <= threshold]
    values: dict[str, list[str]] = {c: [] for c in admitted}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["code"])):
        if r["column_name"] in values and r["value"] is not None:
            values[r["column_name"]].append(r["value"])
    return CategoryDictionary(values, {**exact, **distinct})


def encode(df: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    """Replace each encoded column by its int code (null for null or unseen
    values); other columns pass through unchanged, in place."""
    out = []
    for name in df.columns:
        if name in dictionary.values:
            m = dictionary.code_map(name)
            code = F.lit(None) if m is None else F.try_element_at(m, F.col(name).cast("string"))
            out.append(code.cast("int").alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def encoded_rows(
    df: DataFrame, dictionary: CategoryDictionary, keys: Sequence[str], *, with_value: bool = False
) -> DataFrame:
    """One row per input row and encoded column: ``keys..., column_name, [value,] code``."""
    items = []
    for c in dictionary.columns:
        m = dictionary.code_map(c)
        text = F.col(c).cast("string")
        code = F.lit(None).cast("int") if m is None else F.try_element_at(m, text).cast("int")
        parts = [F.lit(c).alias("column_name")]
        if with_value:
            parts.append(text.alias("value"))
        parts.append(code.alias("code"))
        items.append(F.struct(*parts))
    return df.select(*keys, F.inline(F.array(*items)))


def decode(codes: DataFrame, dictionary_frame: DataFrame) -> DataFrame:
    """Add ``value`` to rows of ``(…, column_name, code)`` from a dictionary table.

    The dictionary holds at most ``columns x threshold`` rows, so it is
    broadcast: the coded rows are never shuffled.
    """
    d = dictionary_frame.select("column_name", "code", "value")
    return codes.join(F.broadcast(d), ["column_name", "code"], "left")


def persist_dictionary(dictionary_frame: DataFrame, path: str, *, name: str | None = None) -> None:
    """Persist ``(column_name, code, value)`` as parquet, which keeps tabs and
    newlines intact. The dictionary becomes the newest version in the folder ``path``
    and replaces earlier ones for ``read_dictionary``; no file is removed.

    With ``name`` it also replaces the dictionary that the session catalog has under that name, for any reader of
    the catalog. They see the earlier one until the new one is written whole."""
    frame = dictionary_frame.select("column_name", "code", "value").coalesce(1)
    spark, version = frame.sparkSession, 1
    while path_exists(spark, f"{path}/version={version}"):
        version += 1
    frame.write.parquet(f"{path}/version={version}")
    if name:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}/version={version}`")


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete dictionary that ``persist_dictionary`` wrote to ``path``."""
    newest = version = 1
    while path_exists(spark, f"{path}/version={version}"):
        if path_exists(spark, f"{path}/version={version}/_SUCCESS"):
            newest = version
        version += 1
    return spark.read.parquet(f"{path}/version={newest}")


@dataclass
class EncodeResult:
    status: str
    csv_path: str
    dictionary_path: str | None
    summary: DataFrame


def encode_to_csv(
    spark: SparkSession,
    table: DataFrame,
    csv_path: str,
    dictionary_path: str,
    *,
    threshold: int = 100,
    exclude: Sequence[str] = (),
    screen: bool = False,
    dictionary_name: str | None = None,
) -> EncodeResult:
    """Encode every column with at most ``threshold`` values, write the encoded
    table as a headered CSV folder and persist the dictionary.

    An existing CSV target is refused: the status is ``"exists"`` and neither
    output is written. The summary has one row per input column: position,
    exact distinct values (null counted; null for columns that were excluded,
    or screened out as clearly above the threshold), whether it was encoded and
    its code count.
    """
    dictionary = fit_dictionary(table, threshold=threshold, exclude=exclude, screen=screen)
    status = write_csv(encode(table, dictionary), csv_path)
    written_dictionary = None
    if status == "written":
        persist_dictionary(dictionary.to_frame(spark), dictionary_path, name=dictionary_name)
        written_dictionary = dictionary_path
    rows = [
        (
            c,
            i,
            dictionary.distinct_values.get(c),
            c in dictionary.values,
            len(dictionary.values[c]) if c in dictionary.values else None,
        )
        for i, c in enumerate(table.columns)
    ]
    summary = spark.createDataFrame(
        rows, "column_name string, position int, distinct_values bigint, encoded boolean, codes int"
    )
    return EncodeResult(status, csv_path, written_dictionary, summary)
