"""Aggregate and scalar column builders with the reporting tables' rounding rules.

Reported means are rounded half up (away from zero on a tie) from the *exact* mean.
A mean of doubles depends on the order rows are added in, which changes with the
partitioning, and a binary double cannot hold most ties exactly.  Measurements are
therefore summed as ``DECIMAL(18, 6)`` (microsecond or micro-degree resolution), which is
exact and order independent, and the quotient is rounded as a decimal.  Minimum and
standard deviation are rounded from the double with Spark's ``round``, which rounds the
shortest decimal text of the double half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale at which measurements are summed exactly.
MEASURE_TYPE = "decimal(18,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """``c`` as a double, with NaN and infinities made NULL."""
    x = _col(c).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def decimal_sum(c: Column | str) -> Column:
    """Exact sum of a measurement column (NULLs, NaN and infinities ignored), as a decimal."""
    return F.sum(finite(c).cast(MEASURE_TYPE))


def half_up_ratio(total: Column | str, count: Column | str, places: int) -> Column:
    """``total / count`` rounded half up to ``places`` decimals, as a double.

    NULL when ``count`` is 0 or NULL.  Sums of sums are wider decimals, whose quotients
    Spark would cut to 6 decimals before they are rounded; a narrower total prevents that.
    """
    n = _col(count)
    q = F.when(n > 0, _col(total).cast("decimal(28,6)") / n.cast("decimal(20,0)"))
    return F.round(q, places).cast("double")


def half_up_mean(c: Column | str, places: int = 3) -> Column:
    """Exact mean of the non-NULL values of ``c``, rounded half up, as a double.

    NaN and infinities are left out (a decimal cannot hold them).
    """
    x = finite(c)
    return half_up_ratio(decimal_sum(x), F.count(x), places)


def half_up(c: Column | str, places: int = 3) -> Column:
    """Round a double half up on its shortest decimal text."""
    return F.round(_col(c), places)


def rounded_min(c: Column | str, places: int = 3) -> Column:
    """Minimum of ``c`` rounded half up."""
    return F.round(F.min(_col(c)), places)


def rounded_stddev(c: Column | str, places: int = 3) -> Column:
    """Sample standard deviation of ``c`` rounded half up (NULL below two values)."""
    return F.round(F.stddev_samp(_col(c)), places)


def any_flag(predicate: Column) -> Column:
    """1 when the predicate is true for some row of the group, else 0 (NULL counts as false)."""
    return F.max(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("int")
