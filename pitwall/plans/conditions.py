"""What the weather costs in lap time."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.metrics import finite
from pitwall.plans.pace import lap_weather_asof
from pitwall.plans.silver import RACE

#: A cause counts as explained by the others if they leave less than this share of its variation.
EXPLAINED = 1e-10

Products = dict[frozenset, Column]


def _without(products: Products, cause: str, whole: Products) -> Products:
    """Products of what is left of every column after taking out its part along ``cause``."""
    own = products[frozenset([cause])]
    usable = own > EXPLAINED * whole[frozenset([cause])]
    rest = {name for pair in products for name in pair} - {cause}
    along = lambda name: products[frozenset([name, cause])]
    return {frozenset(pair): F.when(usable, products[frozenset(pair)] - along(pair[0]) * along(pair[1]) / own)
            .otherwise(products[frozenset(pair)]) for pair in combinations_with_replacement(sorted(rest), 2)}


def least_squares_within(rows: DataFrame, by: str, groups: list[str], causes: list[str], effect: str) -> DataFrame:
    """(by, rows, one column for each cause): effects of ``causes`` on ``effect`` in each ``by``.

    Each of ``groups`` has a constant of its own.  It drops out when columns are centred in their
    group, so one pass gathers the products of centred columns, however many groups there
    are.  An effect is NULL if the rows don't determine it.
    """
    names = sorted([*causes, effect])
    pairs = {frozenset(pair): f"_{i}" for i, pair in enumerate(combinations_with_replacement(names, 2))}
    constant = lambda name: F.min(name) == F.max(name)

    def product(pair: frozenset) -> Column:
        a, b = min(pair), max(pair)
        return F.when(constant(a) | constant(b), 0.0).otherwise(F.covar_pop(a, b) * F.count(F.lit(1)))

    sums = (rows.groupBy(by, *groups).agg(F.count(F.lit(1)).alias("rows"), *(product(pair).alias(name) for pair, name in pairs.items()))
            .groupBy(by).agg(F.sum("rows").alias("rows"), *(F.sum(name).alias(name) for name in pairs.values())))
    whole = {pair: F.col(name) for pair, name in pairs.items()}

    def alone(cause: str) -> Column:
        left = whole
        for other in causes:
            if other != cause:
                left = _without(left, other, whole)
        own = left[frozenset([cause])]
        return F.when(own > EXPLAINED * whole[frozenset([cause])], left[frozenset([cause, effect])] / own)

    return sums.select(by, "rows", *(alone(cause).alias(cause) for cause in causes))


def weather_impact(silver_laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Seconds that rain, a degree of track temperature and a further race lap add at each circuit.

    Every car has its own pace in every race.  Race laps count with the latest reading at their
    start, if it has a track temperature; pit-out laps don't count.
    """
    laps = silver_laps.filter((F.col("session_type") == RACE) & F.col("circuit").isNotNull() & F.col("lap_number").isNotNull()
                              & (F.coalesce("is_pit_lap", F.lit(0)) != 1))
    seen = lap_weather_asof(laps, weather, keep=["circuit"]).filter(finite("track_temperature").isNotNull())
    rows = seen.select("circuit", "session_key", "driver_number", "lap_time_seconds",
                       F.when(F.col("rainfall") == 1, 1.0).otherwise(0.0).alias("rain_sec"),
                       F.col("track_temperature").cast("double").alias("track_degree_sec"), F.col("lap_number").cast("double").alias("race_lap_sec"))
    return least_squares_within(rows, "circuit", ["session_key", "driver_number"], ["rain_sec", "track_degree_sec", "race_lap_sec"],
                                "lap_time_seconds").withColumnRenamed("rows", "laps")
