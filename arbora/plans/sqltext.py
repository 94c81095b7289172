"""Building blocks of the reference SQL kept beside the jobs.

The jobs are checked against plain SQL over the same tables (run in another
engine), written with the same rules as the Spark expressions: trimming of
U+0000..U+0020, the number pattern, the md5-based split and one row per
(row, column) when columns are stacked.
"""

from __future__ import annotations

from collections.abc import Sequence

# Optional sign, digits with an optional point, optional exponent (whole text).
NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def trimmed(x: str) -> str:
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def number(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def lenient(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN 0.0 ELSE coalesce({number(x)}, 1.0) END)"


def split_unit(seed: int, *keys: str) -> str:
    text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"(('0x' || substr(md5('{seed}:' || {text}), 1, 8))::BIGINT / 4294967296.0)"


def split_label(seed: int, train_fraction: float, *keys: str) -> str:
    return f"(CASE WHEN {split_unit(seed, *keys)} >= {train_fraction!r} THEN 'test' ELSE 'train' END)"


def stacked(source: str, columns: Sequence[str], keep: Sequence[str] = ()) -> str:
    """One row per source row and column: ``keep..., column_name, value`` (text)."""
    items = ", ".join(f"{{'column_name': '{c}', 'value': CAST({q(c)} AS VARCHAR)}}" for c in columns)
    kept = "".join(f"{q(k)}, " for k in keep)
    return f"(SELECT {kept}unnest([{items}], recursive := true) FROM {source})"


def positions(columns: Sequence[str]) -> str:
    rows = ", ".join(f"('{c}', {i})" for i, c in enumerate(columns))
    return f"(SELECT * FROM (VALUES {rows}) AS p(column_name, position))"


def distinct_counts(stacked_sql: str) -> str:
    """Distinct texts per column, null counted as one value."""
    return (
        f"(SELECT column_name, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n "
        f"FROM {stacked_sql} GROUP BY column_name)"
    )


def dictionary(stacked_sql: str, threshold: int = 100) -> str:
    """``(column_name, code, value)`` of the columns with at most ``threshold`` values."""
    return (
        f"(SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) "
        f"AS code, value FROM (SELECT DISTINCT s.column_name, s.value FROM {stacked_sql} s "
        f"JOIN {distinct_counts(stacked_sql)} c ON s.column_name = c.column_name "
        f"WHERE c.n <= {threshold} AND s.value IS NOT NULL))"
    )


def means(stacked_sql: str) -> str:
    return (
        f"SELECT column_name, avg(num) AS mean, count(num) AS numbers FROM "
        f"(SELECT column_name, {number('value')} AS num FROM {stacked_sql}) GROUP BY column_name"
    )
