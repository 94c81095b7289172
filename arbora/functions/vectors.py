"""Vector columns built from native expressions.

``array_to_vector`` makes dense vectors. For sparse vectors Spark has no
constructor expression, so the vector's storage struct (type 0, size, indices,
values) is written as JSON and read back with the vector type; this keeps
explicit zeros, NaN, infinities and full precision without a Python UDF.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_WRAPPED = StructType([StructField("v", VectorUDT(), True)])


def sparse_vector(size: Column | int, indices: Column, values: Column) -> Column:
    """A sparse vector from an int size, 0-based ascending int indices and double values."""
    size_col = F.lit(size) if isinstance(size, int) else size
    storage = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        size_col.cast("int").alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )
    return F.from_json(F.to_json(F.struct(storage.alias("v"))), _WRAPPED)["v"]


def dense_vector(*cols: Column | str) -> Column:
    """A dense vector of the given double columns, in order."""
    items = [F.col(c) if isinstance(c, str) else c for c in cols]
    return array_to_vector(F.array(*[c.cast("double") for c in items]))
