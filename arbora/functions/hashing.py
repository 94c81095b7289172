"""Repeatable train/test assignment from a key.

``u`` is the first 8 hex digits of ``md5('<seed>:' || key)`` read as an
unsigned 32-bit integer and divided by 2^32. It depends only on the key, so the
split does not change with row order, partitioning, retries or the engine: the
same expression in SQL gives the same parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def split_unit(seed: int, *keys: Column | str, sep: str = "|") -> Column:
    """A number in [0, 1) from the seed and the key columns (joined by ``sep``)."""
    if not keys:
        raise ValueError("split_unit needs at least one key column")
    parts: list[Column] = [F.lit(f"{seed}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(sep))
        parts.append(_text(k))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(2**32))


def split_label(
    seed: int, train_fraction: float, *keys: Column | str, sep: str = "|"
) -> Column:
    """'test' when ``u >= train_fraction``, else 'train'."""
    return F.when(
        split_unit(seed, *keys, sep=sep) >= F.lit(float(train_fraction)), F.lit("test")
    ).otherwise(F.lit("train"))
