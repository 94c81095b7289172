"""Column expressions shared by the operators: text checks, lenient and strict
numbers, repeatable hash splits and vector construction. Every function here
returns a native Spark ``Column``, so it stays inside whole-stage codegen."""

from arbora.functions.hashing import split_label, split_unit
from arbora.functions.text import (
    NUMBER_PATTERN,
    is_number,
    lenient_number,
    number_or_null,
    trim_control,
)
from arbora.functions.vectors import dense_vector, sparse_vector

__all__ = [
    "NUMBER_PATTERN",
    "dense_vector",
    "is_number",
    "lenient_number",
    "number_or_null",
    "sparse_vector",
    "split_label",
    "split_unit",
    "trim_control",
]
