"""Running aggregates along an integer order inside a key, with no window over a whole key.

A window partitioned by a key sends all of that key's rows to one task.  When one key
holds a large share of the rows (one car's laps of an endurance race), that task does the
work of the whole job.  These operators cut the order column into blocks of ``block``
consecutive values instead:

1. Per (key, block): the block's total (or its last row), one map-side-combined
   aggregation, so this pass shuffles one row per block and map task.
2. Per (key, block): the carry-in, the running total of all earlier blocks, from a window
   over that small block table (one row per block).
3. Per row: a window inside its own (key, block) plus the carry-in, joined on
   (key, block), which is also the window's partitioning, so only the small block table
   is shuffled for the join.

A window group holds at most ``block`` order values of one key, whatever the key's size.
Rows with a NULL order value are left out of the result (a running value is undefined
for them); the callers' inputs already exclude them, so no second pass over the input is
spent on finding them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1024


def _blocked(df: DataFrame, order: str, block: int) -> DataFrame:
    if block < 1:
        raise ValueError("block must be at least 1")
    return df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)).cast("bigint"))


def _carry_in(timed: DataFrame, keys: list[str], totals: dict[str, tuple[Column, object]]) -> DataFrame:
    """Per (key, block): each of ``totals`` (an expression and its combining aggregate)
    aggregated over the block, then combined over all earlier blocks of the key, as
    ``_c_<name>``.  The block aggregation is combined map-side, so this pass shuffles
    one row per (key, block) and map task."""
    blocks = timed.groupBy(*keys, "_blk").agg(*[agg(e).alias(f"_t_{n}") for n, (e, agg) in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(*keys, "_blk", *[agg(F.col(f"_t_{n}")).over(earlier).alias(f"_c_{n}")
                                         for n, (_, agg) in totals.items()])


def _join_carry(within: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """``within`` left-joined to its block's carry-in; NULL keys match, as they share a
    window partition."""
    right = carry.select(*[F.col(k).alias(f"_k_{k}") for k in keys + ["_blk"]],
                         *[c for c in carry.columns if c not in keys and c != "_blk"])
    cond = [within[k].eqNullSafe(right[f"_k_{k}"]) for k in keys + ["_blk"]]
    return within.join(right, on=cond, how="left").drop(*[f"_k_{k}" for k in keys + ["_blk"]])


def running_sum(df: DataFrame, keys: Sequence[str], order: str, values: Mapping[str, Column | str],
                block: int = DEFAULT_BLOCK) -> DataFrame:
    """``df`` with one column per entry of ``values``: the sum of that expression over
    the rows of the same key whose ``order`` is at most this row's (peers included);
    NULL when all of those are NULL, as for a plain running sum.

    Sums are combined block by block, so they equal the plain running sum exactly for
    integer and decimal inputs, and up to rounding order for doubles.
    """
    keys = list(keys)
    names = list(values)
    exprs = {n: (F.col(v) if isinstance(v, str) else v) for n, v in values.items()}
    timed = _blocked(df.withColumns({f"_v_{n}": e for n, e in exprs.items()}), order, block).filter(
        F.col(order).isNotNull())

    carry = _carry_in(timed, keys, {n: (F.col(f"_v_{n}"), F.sum) for n in names})
    inside = Window.partitionBy(*keys, "_blk").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    within = timed.withColumns({f"_w_{n}": F.sum(f"_v_{n}").over(inside) for n in names})
    joined = _join_carry(within, carry, keys)
    result = joined.withColumns({
        n: (F.when(F.col(f"_c_{n}").isNull(), F.col(f"_w_{n}"))
            .when(F.col(f"_w_{n}").isNull(), F.col(f"_c_{n}"))
            .otherwise(F.col(f"_w_{n}") + F.col(f"_c_{n}")))
        for n in names})
    return result.drop("_blk", *[f"_{p}_{n}" for n in names for p in ("v", "w", "c")])


def previous_row(df: DataFrame, keys: Sequence[str], order: str, carry: Sequence[str],
                 prefix: str = "prev_", block: int = DEFAULT_BLOCK) -> DataFrame:
    """``df`` with ``prefix + order`` and ``prefix + c`` for each ``c`` in ``carry``: the
    values of the row of the same key with the largest ``order`` strictly below this
    row's (NULL when there is none).  Among rows sharing that order value, the one with
    the largest ``carry`` values (NULL first) is taken.
    """
    keys = list(keys)
    carry = list(carry)
    packed = F.struct(F.col(order).alias("o"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
    timed = _blocked(df.withColumn("_p", packed), order, block).filter(F.col(order).isNotNull())

    carried = _carry_in(timed, keys, {"p": (F.col("_p"), F.max)})
    before = Window.partitionBy(*keys, "_blk").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    within = timed.withColumn("_w", F.max("_p").over(before))
    joined = _join_carry(within, carried, keys).withColumn("_m", F.coalesce("_w", "_c_p"))
    outputs = {prefix + order: F.col("_m.o"), **{prefix + c: F.col(f"_m.c{i}") for i, c in enumerate(carry)}}
    return joined.withColumns(outputs).drop("_blk", "_p", "_w", "_c_p", "_m")
