"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An ordering term: (column, descending?, nulls last?).
Order = tuple[str, bool, bool]


def asc(col: str, nulls_last: bool = True) -> Order:
    return (col, False, nulls_last)


def desc(col: str, nulls_last: bool = True) -> Order:
    """Descending with nulls last, i.e. "latest first, null lowest"."""
    return (col, True, nulls_last)


def _sortable(df: DataFrame, col: str, descending: bool) -> Column:
    dtype = df.schema[col].dataType.simpleString()
    c = F.col(col)
    if not descending:
        return c
    if dtype == "date":
        return -F.unix_date(c)
    if dtype.startswith("timestamp"):
        return -F.unix_micros(c)
    if dtype in ("bigint", "int", "smallint", "tinyint", "double", "float"):
        return -c
    raise TypeError(f"descending order on {dtype} column {col} is not supported")


def order_key(df: DataFrame, order: Sequence[Order]) -> Column:
    """A struct whose ascending order is the requested multi-column order.

    Each term contributes a null flag (placing nulls first or last) and the
    value, negated for descending dates, timestamps and numbers.
    """
    parts = []
    for i, (col, descending, nulls_last) in enumerate(order):
        flag = F.col(col).isNull() if nulls_last else F.col(col).isNotNull()
        parts.append(flag.alias(f"n{i}"))
        parts.append(_sortable(df, col, descending).alias(f"v{i}"))
    return F.struct(*parts)


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """One row per key: the first row in ``order`` (ties by all other columns).

    Implemented as a grouped ``min_by`` so every executor reduces its rows
    before the shuffle; a key holding a third of all rows never lands whole
    in one task.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    tie_break = [asc(c) for c in others if c not in {o[0] for o in order}]
    key = order_key(df, list(order) + tie_break)
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), key).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def non_empty(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
