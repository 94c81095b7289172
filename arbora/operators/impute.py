"""Mean imputation that keeps column types.

The means are fitted once (one aggregate, one small row to the driver) on a
table that may differ from the one they are applied to — for example the whole
attribute table rather than the rows that survived a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from arbora.operators.profile import column_means
from arbora.sources.tables import as_frame


def fit_means(source: DataFrame | str, columns: Sequence[str]) -> dict[str, float | None]:
    """Mean of the values that read as numbers in each column (None when there
    are none). ``source`` is a DataFrame or the name of a view or table."""
    rows = column_means(as_frame(source), columns).select("column_name", "mean").collect()
    return {r["column_name"]: r["mean"] for r in rows}


def mean_text(value: float) -> str:
    """Shortest decimal text that reads back as the same double (10/3 gives
    '3.3333333333333335')."""
    return repr(float(value))


def fill_means(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Replace missing values with the fitted means, keeping each column's type.

    Text columns receive the mean as text; numeric columns receive it cast to
    their type; NaN counts as missing in floating columns. Columns whose mean is
    None are left unchanged, and non-missing values are never touched.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        mean = means.get(name)
        col = F.col(name)
        if name not in means or mean is None:
            out.append(col)
            continue
        dtype = fields[name]
        if isinstance(dtype, StringType):
            out.append(F.coalesce(col, F.lit(mean_text(mean))).alias(name))
        elif isinstance(dtype, (DoubleType, FloatType)):
            out.append(F.when(col.isNull() | F.isnan(col), F.lit(mean).cast(dtype)).otherwise(col).alias(name))
        elif isinstance(dtype, NumericType):
            out.append(F.coalesce(col, F.lit(mean).cast(dtype)).alias(name))
        else:
            raise TypeError(f"cannot fill column {name} of type {dtype.simpleString()} with a mean")
    return df.select(*out)
