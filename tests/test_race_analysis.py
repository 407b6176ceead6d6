"""Traffic, forecasts, strengths and standings on small races made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall import reports
from pitwall.operators.stretches import in_stretches
from pitwall.plans import profile, results, strengths, traffic

RESULTS = "session_key long, driver_number long, revision long, position long, laps_completed long"
ROSTER = "session_key long, driver_number long, driver_name string"


def test_rows_near_the_end_of_a_stretch_are_lent_to_the_next(spark):
    rows = in_stretches(spark.createDataFrame([(at,) for at in (-1, 0, 7, 8, 9, 10)] + [(None,)], "at int"), "at", 10, 2).collect()
    assert sorted((r["at"], r._stretch, r._own) for r in rows) == [
        (-1, -1, True), (-1, 0, False), (0, 0, True), (7, 0, True), (8, 0, True), (8, 1, False), (9, 0, True), (9, 1, False), (10, 1, True)]


@pytest.mark.parametrize("stretch_sec", [2, 3, 600])
def test_traffic_reaches_exactly_two_seconds_back(spark, stretch_sec):
    at = lambda sec: f"2024-05-01T12:00:{sec:09.6f}+00:00"
    laps = [(1, at(0), 90.0, 0), (2, at(2), 91.0, None), (3, at(4.000001), 92.0, 0), (4, at(4.000001), 93.0, 0),
            (5, at(5), 94.0, 1), (6, at(7), 95.0, 0), (6, at(8), 97.0, 0), (6, "not a time", 99.0, 0), (7, None, 99.0, 0),
            # The same instant as car 6's first lap, in local time.
            (8, "2024-05-01T14:00:07+02:00", 96.0, 0)]
    table = spark.createDataFrame([(1, *lap, "Race") for lap in laps],
                                  "session_key long, driver_number long, date_start string, lap_time_seconds double, is_pit_lap int, session_type string")
    got = {r.driver_number: r[2:] for r in traffic.clean_air_pace(table, stretch_sec=stretch_sec).collect()}
    assert got == {1: (1, 0, 90.0, None, None), 2: (0, 1, None, 91.0, None), 3: (0, 1, None, 92.0, None), 4: (0, 1, None, 93.0, None),
                   6: (0, 2, None, 96.0, None), 8: (0, 1, None, 96.0, None)}


def test_forecasts_beat_the_last_lap_and_know_nothing_later(spark, sf0001):
    race = reports.race_laps(spark, sf0001)
    rows = {(r.session_key, r.driver_number, r.lap_number): r for r in traffic.lap_time_forecast(race).collect()}
    laps = {(r.session_key, r.driver_number, r.lap_number): r.t for r in
            race.groupBy("session_key", "driver_number", "lap_number").agg(F.min("lap_time_seconds").alias("t")).collect()}
    errors, repeated = 0.0, 0.0
    for (session, car, lap), row in rows.items():
        last = max(n for s, c, n in laps if (s, c) == (session, car) and n is not None and n < lap)
        errors += abs(row.forecast_sec - row.actual_sec)
        repeated += abs(laps[session, car, last] - row.actual_sec)
    assert errors <= 0.9 * repeated
    later = race.withColumn("lap_time_seconds", F.when(F.col("lap_number") >= 5, F.col("lap_time_seconds") * 3).otherwise(F.col("lap_time_seconds")))
    changed = {(r.session_key, r.driver_number, r.lap_number): r.forecast_sec for r in traffic.lap_time_forecast(later).collect()}
    assert all(changed[key] == row.forecast_sec for key, row in rows.items() if key[2] <= 5)
    assert any(changed[key] != row.forecast_sec for key, row in rows.items() if key[2] > 5)


def exact_strengths(races: list[list[int]], drivers: int) -> np.ndarray:
    """The maximum by Newton's method on the whole matrix of second derivatives."""
    s = np.zeros(drivers)
    for _ in range(50):
        slope, curvature = -s.copy(), np.eye(drivers)
        for race in races:
            for place, driver in enumerate(race):
                left = np.array(race[place:])
                chance = np.exp(s[left]) / np.exp(s[left]).sum()
                slope[driver] += 1
                slope[left] -= chance
                curvature[np.ix_(left, left)] += np.diag(chance) - np.outer(chance, chance)
        s += np.linalg.solve(curvature, slope)
    return s


def test_ratings_equal_the_exact_solution(spark):
    draw = random.Random(3)
    races = [draw.sample(range(12) if race % 3 else range(10, 20), draw.randint(1, 8)) for race in range(40)]
    rows = [(race, driver, 2, place, 1) for race, order in enumerate(races) for place, driver in enumerate(order, 1)]
    # Repeated rows, an older revision in another order, a car without a place and one without a driver change nothing.
    rows += rows[:30] + [(race, driver, 1, 50 - place, 1) for race, driver, _, place, _ in rows[:30]] + [(0, 98, 2, None, 1), (0, 99, 2, 1, 1)]
    roster = spark.createDataFrame([(race, driver, f"driver {driver:02d}") for race in range(40) for driver in [*range(20), 98]], ROSTER)
    got = {r.driver_name: r for r in strengths.driver_strength_ratings(spark.createDataFrame(rows, RESULTS), roster).collect()}
    wanted = exact_strengths(races, 20)
    raced = {driver for race in races for driver in race}
    assert set(got) == {f"driver {driver:02d}" for driver in raced}
    for driver in raced:
        row = got[f"driver {driver:02d}"]
        assert abs(row.rating - (1500 + 400 * wanted[driver] / math.log(10))) <= 0.1
        assert row.sessions == sum(driver in race for race in races)
    assert strengths.driver_strength_ratings(spark.createDataFrame([], RESULTS), roster).collect() == []


def test_a_race_scores_in_each_of_its_series_and_equal_drivers_share_a_place(spark):
    calendar = spark.createDataFrame([(1, 1, 2024, "full"), (1, 2, 2024, "full"), (1, 2, 2024, "full"), (2, 1, 2024, "full"), (3, 1, 2024, "sprint")],
                                     "session_key long, series_key long, season long, scoring string")
    order = {1: "ABC", 2: "BAC", 3: "CAB"}
    rows = [(session, ord(driver), 1, place, 1) for session, drivers in order.items() for place, driver in enumerate(drivers, 1)]
    rows.append((1, ord("D"), 1, None, 1))
    roster = spark.createDataFrame([(session, ord(driver), driver) for session in order for driver in "ABCD"], ROSTER)
    got = results.standings_by_series(calendar, spark.createDataFrame(rows, RESULTS), roster).collect()
    assert sorted(tuple(r)[:5] for r in got) == [
        (1, 2024, "A", 1, 50), (1, 2024, "B", 2, 49), (1, 2024, "C", 3, 38), (1, 2024, "D", 4, 0),
        (2, 2024, "A", 1, 25), (2, 2024, "B", 2, 18), (2, 2024, "C", 3, 15), (2, 2024, "D", 4, 0)]
    level = results.standings_by_series(calendar.filter("session_key < 3 and series_key = 1"), spark.createDataFrame(rows, RESULTS), roster)
    assert {r.driver_name: r.championship_position for r in level.collect()} == {"A": 1, "B": 1, "C": 3, "D": 4}


def test_profile_of_odd_values_and_of_an_empty_table(spark):
    schema = "number double, words string, list array<int>, flag boolean"
    rows = [(0.0, "a", [1, None], True), (-0.0, "A", [1, None], None), (float("nan"), "a ", [None, 1], True),
            (float("nan"), None, [], True), (None, "a", None, False), (2.5, "a", None, False)]
    table = spark.createDataFrame(rows, schema)
    assert [tuple(r)[1:] for r in profile.column_profile(table, "t").collect()] == [
        ("number", 6, 1, 3, 0.0, 2.5), ("words", 6, 1, 3, None, None), ("list", 6, 2, 3, None, None), ("flag", 6, 1, 2, None, None)]
    assert [tuple(r)[1:] for r in profile.column_profile(table.limit(0), "t").collect()] == [
        (name, 0, 0, 0, None, None) for name in table.columns]


def test_spellings_of_a_team_share_the_commonest_name(spark):
    names = ["Red Fox"] * 2 + ["RED FOX", " red  fox "] + ["Réd Fox"] + ["B", "b"] + [None]
    got = profile.team_name_variants(spark.createDataFrame([(name,) for name in names], "team_name string")).collect()
    assert sorted(tuple(r) for r in got) == [(" red  fox ", "Red Fox", 1, 3), ("B", "B", 1, 2), ("RED FOX", "Red Fox", 1, 3),
                                             ("Red Fox", "Red Fox", 2, 3), ("Réd Fox", "Réd Fox", 1, 1), ("b", "B", 1, 2)]
