"""Ranking without funnelling a table through one task.

``row_number()`` over a window with no partition moves every row into a single task.
:func:`global_row_number` instead sorts with range partitioning (balanced by sampling),
counts the rows of each sorted partition, and offsets each partition by the rows before
it.  The offsets table has one row per partition, so its size is bounded by the
partition count, never by the data.

:func:`row_number_within` numbers the rows of each group the same way, so that one
group holding most rows is still sorted by many tasks.

:func:`top_k_per_group` relies on Spark's window group limit: the filter on
``row_number() <= k`` is applied per map task before the shuffle, so at most k rows per
group and task are moved, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n in ``order`` (a total order gives a unique numbering)."""
    pid = "_part"
    ensure_checkpoint_dir(df.sparkSession)
    # Which partition a row lies in is fixed once, in the shared folder: sorted a second
    # time, or with fewer columns, the table may be cut at other places.
    sorted_df = df.orderBy(*order).withColumn(pid, F.spark_partition_id()).checkpoint()
    within = Window.partitionBy(pid).orderBy(*order)
    numbered = sorted_df.withColumn("_in_part", F.row_number().over(within))
    sizes = sorted_df.groupBy(pid).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(pid, "_offset")
    return (
        numbered.join(F.broadcast(offsets), on=pid)
        .withColumn(name, (F.col("_offset") + F.col("_in_part")).cast("int"))
        .drop(pid, "_in_part", "_offset")
    )


def row_number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                      name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n inside each group of ``group`` in ``order`` (a total order
    gives a unique numbering), without a window over a whole group.

    Rows are numbered over (group, order) by :func:`global_row_number`, so a large group
    is spread over many sorted partitions; each group then subtracts its first number,
    taken from a map-side-combined aggregation with one row per group.
    """
    numbered = global_row_number(df, [*[F.col(g).asc_nulls_last() for g in group], *order], "_n")
    firsts = numbered.groupBy(*group).agg(F.min("_n").alias("_first"))
    firsts = firsts.select(*[F.col(g).alias(f"_g_{g}") for g in group], "_first")
    cond = [numbered[g].eqNullSafe(firsts[f"_g_{g}"]) for g in group]
    return (numbered.join(firsts, on=cond)
            .withColumn(name, (F.col("_n") - F.col("_first") + 1).cast("int"))
            .drop("_n", "_first", *[f"_g_{g}" for g in group]))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``name``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)
