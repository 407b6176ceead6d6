"""Models on the cleaned laps: driver pace net of circuit, and podium prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.additive import fit_additive

T = "lap_time_seconds"


def driver_circuit_pace_model(race_laps: DataFrame) -> DataFrame:
    """Per season, fit lap time = circuit effect + driver effect by least squares.

    Every race lap with a driver, circuit and season counts, slow laps included.  The
    driver effect (negative is faster) has mean 0 within each group of drivers and
    circuits linked by laps.  Returns driver_name, year, pace_effect_sec, laps.
    """
    laps = race_laps.filter(F.col("driver_name").isNotNull() & F.col("circuit").isNotNull()
                            & F.col("year").isNotNull())
    cells = laps.groupBy("year", "circuit", "driver_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(T).alias("s"))
    _, drivers = fit_additive(cells, "year", "circuit", "driver_name", "n", "s")
    counts = cells.groupBy("driver_name", "year").agg(F.sum("n").alias("laps"))
    return drivers.join(counts, on=["driver_name", "year"]).select(
        "driver_name", "year", F.col("effect").alias("pace_effect_sec"), "laps")
