"""Feature preparation: lenient numbers, dense labelled examples, repeatable
splits and ordered samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbora.functions.hashing import split_label
from arbora.functions.text import lenient_number, strict_number


def coerce_numbers(
    df: DataFrame, columns: Sequence[str], *, missing: float = 0.0, invalid: float = 1.0
) -> DataFrame:
    """Cast the listed columns to double leniently (null gives ``missing``, text
    that is not a number gives ``invalid``); other columns are unchanged."""
    wanted = set(columns)
    return df.select(
        *[lenient_number(c, missing, invalid).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def number_array(columns: Sequence[str], *, missing: float = 0.0, invalid: float = 1.0) -> Column:
    """The lenient numbers of ``columns`` in order, as one array."""
    return F.array(*[lenient_number(c, missing, invalid) for c in columns])


def dense_examples(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    *,
    numbers: Column | None = None,
    keep: Sequence[str] = (),
    drop_last: bool = False,
    missing: float = 0.0,
    invalid: float = 1.0,
    strict_label: bool = True,
) -> DataFrame:
    """``keep..., label, features``: the label as a double (a value that is not a
    number fails the job unless ``strict_label`` is off) and a dense vector of
    the lenient numbers of ``features`` in order. ``drop_last`` leaves the last
    feature out. The width is fixed by the column list, never by the row.
    ``numbers``, an array read beforehand with ``number_array``, follows the features."""
    cols = list(features)[:-1] if drop_last else list(features)
    lab: Column = F.col(label).cast("double")
    if strict_label and dict(df.dtypes)[label] == "string":
        lab = strict_number(label, f"label {label} is not a number")
    values = number_array(cols, missing=missing, invalid=invalid)
    if numbers is not None:
        values = F.concat(values, numbers)
    return df.select(*keep, lab.alias("label"), array_to_vector(values).alias("features"))


def with_split(
    df: DataFrame, keys: Sequence[str], *, seed: int = 123, train_fraction: float = 0.7, name: str = "split"
) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from a hash of the key columns (see
    ``arbora.functions.hashing``): repeatable, independent of partitioning."""
    return df.withColumn(name, split_label(seed, train_fraction, *keys))


def first_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in the given ascending order (each partition keeps
    its own top ``n``; only those are merged)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
