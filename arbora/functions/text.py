"""Text rules for values exported as strings.

A value "is a number" when, after removing leading and trailing characters
U+0000 to U+0020, it is an optional sign, digits with an optional decimal
point, and an optional exponent. Thousands separators, ``N/A``, codes such as
``R1``, dates, ``NaN`` and ``Infinity`` are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing control characters and spaces (U+0000 to U+0020).
CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"
# Optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same between characters U+0000 to U+0020, which the cast to double trims.
_PADDED_NUMBER = r"\A[\x00-\x20]*+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?[\x00-\x20]*+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove leading and trailing U+0000..U+0020 (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c).cast("string"), CONTROL_EDGES, "")


def is_number(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; null stays null."""
    return _col(c).cast("string").rlike(_PADDED_NUMBER)


def number_or_null(c: Column | str) -> Column:
    """The value as a double when it is a number, else null."""
    # A cast that fails raises and catches an exception inside, which takes far
    # longer than the pattern, so only numbers are cast.
    return F.when(is_number(c), _col(c).cast("string").try_cast("double"))


def lenient_number(
    c: Column | str, missing: float = 0.0, invalid: float = 1.0
) -> Column:
    """Read text as a number leniently: null gives ``missing``, a number its
    value, any other text ``invalid``."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(float(missing)))
        .otherwise(F.coalesce(number_or_null(c), F.lit(float(invalid))))
        .cast("double")
    )


def strict_number(c: Column | str, message: str) -> Column:
    """The trimmed value as a double; fails the job when it is not a number."""
    return F.when(is_number(c), number_or_null(c)).otherwise(
        F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(_col(c).cast("string"), F.lit("null"))))
    ).cast("double")
