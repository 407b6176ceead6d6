"""As-of join: attach to each left row the latest right row at or before its time.

Spark has no as-of join, and the obvious window over one key's whole history puts a
key that holds a large share of the rows into one task.  This operator bounds every
window by a time bucket instead:

1. Right rows are reduced to one per (key, instant) by a deterministic tie-break.
2. Time is cut into buckets of ``bucket_seconds``.  For every (key, bucket) that has
   left rows, the *carry-in* is the latest right row of an earlier bucket; it is found
   with a window over the small per-(key, bucket) table.
3. The right rows of a bucket and its carry-in become intervals, each valid until the
   next one (a window over one bucket's right rows).  Left rows join the interval of
   their bucket that holds their time: an equality join on (key, bucket) with a range
   condition.  A right row at the same instant as a left row counts (``at or before``).

No window ever holds left rows, and a window over right rows holds one bucket of one
key.  However many left rows a (key, bucket) holds, they are the streamed side of a
join against at most a bucket's worth of intervals, which adaptive execution splits
when the partition is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.pick import pick_first


def _bucket(t: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(t)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
              right_columns: Sequence[str], tie_order: Sequence[str] | None = None,
              bucket_seconds: int = 3600) -> DataFrame:
    """``left`` with ``right_time`` and ``right_columns`` of its as-of match (NULL if none).

    Among right rows at the same instant, the smallest on ``tie_order`` (NULL last)
    wins; by default ``right_columns`` in order.  Left rows with a NULL time get no match.
    Right column names must not clash with left column names.
    """
    by = list(by)
    right_columns = list(right_columns)
    tie_order = list(tie_order) if tie_order is not None else right_columns
    carried = [right_time] + right_columns

    readings = pick_first(right.filter(F.col(right_time).isNotNull()), by + [right_time], tie_order,
                          carry=right_columns)
    reading = F.struct(*[F.col(c) for c in carried])
    readings = readings.select(*by, _bucket(right_time, bucket_seconds).alias("_b"), reading.alias("_r"))

    left_cols = left.columns
    lefts = left.select(*by, F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
                        F.col(left_time).alias("_t"))
    timed = lefts.filter(F.col("_t").isNotNull()).withColumn("_b", _bucket("_t", bucket_seconds))

    # Carry-in: latest reading of any earlier bucket, per (key, bucket) with left rows.
    last_per_bucket = readings.groupBy(*by, "_b").agg(F.max("_r").alias("_last"))
    needed = timed.select(*by, "_b").distinct().withColumn("_last", F.lit(None).cast(last_per_bucket.schema["_last"].dataType))
    marks = (needed.withColumn("_kind", F.lit(0))
             .unionByName(last_per_bucket.withColumn("_kind", F.lit(1))))
    upto = Window.partitionBy(*by).orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carry = (marks.withColumn("_carry", F.last("_last", ignorenulls=True).over(upto))
             .filter((F.col("_kind") == 0) & F.col("_carry").isNotNull())
             .select(*by, "_b", F.col("_carry").alias("_r")))

    # Intervals per (key, bucket): each reading of the bucket and the carry-in, each valid
    # until the next one.  A bucket holds at most its own readings plus one interval.
    spans = readings.select(*by, "_b", "_r").unionByName(carry.select(*by, "_b", "_r"))
    following = Window.partitionBy(*by, "_b").orderBy(F.col(f"_r.{right_time}"))
    spans = spans.select(*[F.col(k).alias(f"_s_{k}") for k in by], F.col("_b").alias("_sb"), "_r",
                         F.lead(F.col(f"_r.{right_time}")).over(following).alias("_until"))

    # Every left row (NULL times included) meets the interval of its bucket that holds its
    # time: an equi-join on (key, bucket) with a range condition, whose skewed partitions
    # adaptive execution can split, unlike a window over the bucket.
    rows = lefts.withColumn("_b", _bucket("_t", bucket_seconds))
    start = F.col(f"_r.{right_time}")
    cond = ([rows[k].eqNullSafe(spans[f"_s_{k}"]) for k in by]
            + [rows["_b"] == spans["_sb"], rows["_t"] >= start,
               spans["_until"].isNull() | (rows["_t"] < spans["_until"])])
    matched = rows.join(spans, on=cond, how="left")
    return matched.select(*[F.col(f"_l.{c}").alias(c) for c in left_cols],
                          *[F.col(f"_r.{c}").alias(c) for c in carried])
