"""Windows over a short reach, with no window over a whole key.

A look back over the last seconds or laps needs only rows close by.  Rows are therefore dealt
to stretches of their order value, and those near the end of a stretch are lent to the
next one.  A window inside one stretch then sees all it needs, and a key that holds a
large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_stretches(df: DataFrame, order: str, length: int, reach: int) -> DataFrame:
    """``df`` with ``_stretch``, for windows over the last ``reach`` of the integer column ``order``.

    Each row is its stretch's own (``_own``) once; the last ``reach`` of a stretch are also
    lent to the next.  Rows with a NULL ``order`` are left out.
    """
    if not 0 < reach <= length:
        raise ValueError("reach must be above 0 and at most the length of a stretch")
    own = F.floor(F.col(order) / F.lit(length)).cast("bigint")
    after = F.floor((F.col(order) + F.lit(reach)) / F.lit(length)).cast("bigint")
    return (df.filter(F.col(order).isNotNull())
            .select("*", own.alias("_at"), F.explode(F.sequence(own, after)).alias("_stretch"))
            .withColumn("_own", F.col("_stretch") == F.col("_at")).drop("_at"))
