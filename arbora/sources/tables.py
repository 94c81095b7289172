"""Parquet tables kept as ``<folder>/<name>.parquet``, and named tables of the
session catalog (temporary views included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; filters and projections applied later
    are pushed into the parquet scan by the optimizer, and rows keep their order."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def as_frame(source: DataFrame | str) -> DataFrame:
    """``source`` itself, or the view or catalog table of that name in the
    active session, so statistics can be fitted on a table other steps
    registered with ``createOrReplaceTempView`` or ``saveAsTable``."""
    if isinstance(source, str):
        spark = SparkSession.getActiveSession()
        if spark is None:
            raise RuntimeError(f"no active Spark session to look up table {source!r}")
        return spark.table(source)
    return source
