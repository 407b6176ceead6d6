"""Pick one row per key, deterministically, in a single aggregation.

``min`` over a struct compares field by field, so a struct of the ordering columns
followed by the carried columns selects the smallest row of each group.  Each ordering
column is preceded by its NULL flag, which puts NULL after every value.  Because this is
an ordinary aggregate, Spark combines it map-side before the shuffle: a key holding a
large share of the rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_struct(order: Sequence[str | Column], nulls_last: bool = True,
                 carry: Sequence[str] = ()) -> Column:
    """A struct whose natural order is ``order`` ascending (NULLs last by default),
    followed by the ``carry`` columns as fields named after them."""
    fields: list[Column] = []
    for i, c in enumerate(order):
        col = F.col(c) if isinstance(c, str) else c
        if nulls_last:
            fields.append(col.isNull().alias(f"_n{i}"))
        fields.append(col.alias(f"_o{i}"))
    for name in carry:
        fields.append(F.col(name).alias(name))
    return F.struct(*fields)


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               carry: Sequence[str] | None = None, nulls_last: bool = True) -> DataFrame:
    """One row per distinct ``keys``: the row smallest on ``order``.

    Returns ``keys`` followed by ``carry`` (default: the ``order`` columns).  Rows equal on
    ``order`` are further ordered by the carried values, so the result never depends on
    partitioning or arrival order.
    """
    carry = list(order) if carry is None else list(carry)
    extra = [c for c in carry if c not in order]
    # Order by the ordering columns, then by the remaining carried columns.
    s = order_struct(list(order) + extra, nulls_last=nulls_last, carry=carry)
    picked = df.groupBy(*keys).agg(F.min(s).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick")[c].alias(c) for c in carry])
