"""Column builders shared by the plans: exact rounded means, flags, instants."""

from pitwall.functions.metrics import (
    any_flag,
    decimal_sum,
    finite,
    half_up,
    half_up_mean,
    half_up_ratio,
    rounded_min,
    rounded_stddev,
)
from pitwall.functions.timing import instant, try_instant
