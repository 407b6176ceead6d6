"""What a lap's surroundings and history say about its time: traffic, and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.timing import try_instant
from pitwall.operators.percentiles import exact_percentiles
from pitwall.operators.running import previous_row
from pitwall.operators.stretches import in_stretches
from pitwall.plans.silver import RACE

CAR = ["session_key", "driver_number"]
MICROS = 1_000_000


def clean_air_pace(silver_laps: DataFrame, within_sec: float = 2.0, stretch_sec: int = 600) -> DataFrame:
    """Race pace of each car in clean air and close behind another car.

    A lap is in traffic if another car of the session started a lap at the same instant or
    up to ``within_sec`` earlier.  Pit-out laps are not rated, but hold others up; laps
    without a valid start time are left out.  Medians are NULL where a car has no such lap.
    """
    laps = silver_laps.filter(F.col("session_type") == RACE).select(
        *CAR, "lap_time_seconds", (F.coalesce("is_pit_lap", F.lit(0)) != 1).alias("rated"),
        F.unix_micros(try_instant("date_start")).alias("start"))
    reach = round(within_sec * MICROS)
    # Whether all cars seen in a time span are one takes two values, not the cars themselves.
    close = Window.partitionBy("session_key", "_stretch").orderBy("start").rangeBetween(-reach, 0)
    seen = in_stretches(laps, "start", stretch_sec * MICROS, reach).withColumn(
        "traffic", F.min("driver_number").over(close) != F.max("driver_number").over(close))
    paces = exact_percentiles(seen.filter("_own and rated"), [*CAR, "traffic"], "lap_time_seconds", [0.5], ["median"])
    each = lambda kind, column: F.max(F.when(F.col("traffic") == F.lit(kind), F.col(column)))
    return paces.groupBy(*CAR).agg(
        F.coalesce(each(False, "n"), F.lit(0)).alias("clean_laps"), F.coalesce(each(True, "n"), F.lit(0)).alias("traffic_laps"),
        each(False, "median").alias("clean_median_sec"), each(True, "median").alias("traffic_median_sec"),
    ).withColumn("traffic_cost_sec", F.col("traffic_median_sec") - F.col("clean_median_sec"))


def lap_time_forecast(race_laps: DataFrame, laps_back: int = 8, stretch: int = 256) -> DataFrame:
    """Every race lap's time beside a forecast from the car's earlier laps in the race.

    The forecast is the median time of the car's last ``laps_back`` lap numbers, so single slow
    laps, such as those into and out of the pits, don't carry over.  After a longer gap it
    is the time of the latest lap there is.  A car's first lap has no forecast and no row.
    """
    laps = (race_laps.filter("lap_number is not null").groupBy(*CAR, "lap_number")
            .agg(F.min("lap_time_seconds").alias("actual_sec")))
    with_last = previous_row(laps, CAR, "lap_number", ["actual_sec"]).filter("prev_lap_number is not null")
    before = Window.partitionBy(*CAR, "_stretch").orderBy("lap_number").rangeBetween(-laps_back, -1)
    recent = F.array_sort(F.collect_list("actual_sec").over(before))
    forecasts = in_stretches(laps, "lap_number", stretch, laps_back).withColumn("recent", recent).filter("_own")
    n = F.size("recent")
    middle = (F.get("recent", F.floor((n - 1) / 2).cast("int")) + F.get("recent", F.floor(n / 2).cast("int"))) / 2
    return with_last.join(forecasts.select(*CAR, "lap_number", middle.alias("median")), [*CAR, "lap_number"]).select(
        *CAR, "lap_number", "actual_sec", F.coalesce("median", "prev_actual_sec").alias("forecast_sec"))
