"""Exact percentiles that stay within a bounded memory per group.

Rows are first counted per (group, value) with an ordinary aggregation that combines
map-side; the exact percentile then runs over (value, frequency) pairs.  Its state per
group is one entry per *distinct* value, bounded by the value domain (lap times are
recorded to the millisecond over a limited range), not by the number of rows.
Interpolation is linear between the two ranks around p * (n - 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str, ps: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Per group: ``n`` (rows with a non-NULL value) and one column per percentile."""
    counted = (df.filter(F.col(value).isNotNull())
               .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_freq")))
    agg = counted.groupBy(*group).agg(
        F.sum("_freq").cast("bigint").alias("n"),
        F.percentile(F.col(value), F.array(*[F.lit(p) for p in ps]), F.col("_freq")).alias("_p"),
    )
    return agg.select(*group, "n", *[F.col("_p")[i].alias(name) for i, name in enumerate(names)])
