"""Undercuts, weather effects, title races, changed figures and podium features on races made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitwall import reports
from pitwall.plans import changes, conditions, features, pace, results, strategy

LAPS = "session_key long, driver_number long, lap_number long, date_start string"


def lap_start(sec: float) -> str:
    return f"2024-05-01T{12 + int(sec) // 3600:02d}:{int(sec) // 60 % 60:02d}:{sec % 60:09.6f}+00:00"


def undercuts(spark, gap: float, stops: list[tuple], after: float = -1.0, lap_after: int = 14) -> list[tuple]:
    """Car 1 follows car 2 by ``gap`` until lap 12 and by ``after`` from then on."""
    laps = [(1, 2, lap, lap_start(90 * lap)) for lap in range(5, lap_after + 1)]
    laps += [(1, 1, lap, lap_start(90 * lap + (gap if lap < 12 else after))) for lap in range(5, lap_after + 1)]
    sessions = spark.createDataFrame([(1, "Race"), (1, "Race"), (2, "Practice")], "session_key long, session_type string")
    table = spark.createDataFrame(stops, "session_key long, driver_number long, lap_number long")
    return [tuple(row) for row in strategy.undercut_attempts(spark.createDataFrame(laps + laps[:3], LAPS), table, sessions).collect()]


def test_undercuts_hold_at_their_exact_limits(spark):
    stops = [(1, 1, 10), (1, 2, 12), (1, 2, 12), (1, 2, None)]
    assert undercuts(spark, 3.0, stops) == [(1, 1, 2, 10, 12, 3.0, -1.0, 4.0, True)]
    assert undercuts(spark, 2.5, stops, after=0.5) == [(1, 1, 2, 10, 12, 2.5, 0.5, 2.0, False)]
    assert undercuts(spark, 3.000001, stops) == undercuts(spark, 0.0, stops) == undercuts(spark, 3.0, stops, lap_after=13) == []
    # Another stop until the lap after the rival's spoils the attempt, one after that doesn't.
    for car, lap, spoilt in [(1, 11, True), (1, 13, True), (2, 13, True), (2, 10, True), (1, 14, False), (2, 9, False), (1, 9, False)]:
        found = undercuts(spark, 3.0, [*stops, (1, car, lap)])
        assert any(row[3:5] == (10, 12) for row in found) != spoilt
    assert undercuts(spark, 3.0, [(1, 1, 7), (1, 2, 12)]) and not undercuts(spark, 3.0, [(1, 1, 6), (1, 2, 12)])


def exact_effects(rows: list[tuple]) -> list[float | None]:
    """Least squares with a column for every group; None where solutions differ."""
    groups = sorted({row[1] for row in rows})
    table = np.array([[*row[2:5], *(row[1] == group for group in groups)] for row in rows], float)
    solution = np.linalg.lstsq(table, np.array([row[5] for row in rows]), rcond=1e-12)[0]
    _, sizes, directions = np.linalg.svd(table)
    free = directions[np.sum(sizes > 1e-9 * sizes[0]):]
    return [None if np.abs(free[:, i]).max(initial=0) > 1e-6 else solution[i] for i in range(3)]


def test_effects_equal_least_squares_with_a_constant_for_each_group(spark):
    draw = random.Random(4)
    causes = {
        "all": lambda lap: (lap % 3 == 0, draw.gauss(30, 4), lap),
        "dry": lambda lap: (0, draw.gauss(30, 4), lap),
        "warming": lambda lap: (lap % 3 == 0, 20.1 + 0.3 * lap, lap),  # temperature and lap can't be told apart
        "steady": lambda lap: (0, 30.1, lap),
        "mixed": lambda lap: (lap % 2, lap + 3.7 * (lap % 2), lap),  # any two give the third
        "single": lambda lap: (1, 30.1, 7),
    }
    rows = []
    for circuit, cause in causes.items():
        for group in range(4):
            for lap in range(1, 2 if circuit == "single" else 25):
                rain, degrees, number = cause(lap)
                rows.append((circuit, group, float(rain), float(degrees), float(number), 80 + 5 * group + 6 * rain - 0.1 * degrees + draw.gauss(0, 1)))
    table = spark.createDataFrame(rows, "circuit string, car long, a double, b double, c double, sec double")
    for parts in (1, 7):
        got = {row[0]: row for row in conditions.least_squares_within(table.repartition(parts), "circuit", ["car"], ["a", "b", "c"], "sec").collect()}
        for circuit in causes:
            mine = [row for row in rows if row[0] == circuit]
            assert got[circuit][1] == len(mine)
            assert list(got[circuit][2:]) == [want if want is None else pytest.approx(want, abs=1e-6) for want in exact_effects(mine)]


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_weather_effects_equal_least_squares_on_the_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    layers = reports.Layers.of(spark, folder)
    laps = layers.silver_laps.filter("session_type = 'Race'")
    seen = pace.lap_weather_asof(laps, layers.raw.weather, keep=["circuit", "is_pit_lap"]).collect()
    rows = [(r.circuit, (r.session_key, r.driver_number), r.rainfall == 1, r.track_temperature, r.lap_number, r.lap_time_seconds) for r in seen
            if r.circuit is not None and r.lap_number is not None and r.is_pit_lap != 1
            and r.track_temperature is not None and np.isfinite(r.track_temperature)]
    got = {r.circuit: r for r in reports.weather_impact(spark, folder).collect()}
    assert got and set(got) == {row[0] for row in rows}
    for circuit, row in got.items():
        mine = [r for r in rows if r[0] == circuit]
        assert row.laps == len(mine)
        assert list(row[2:]) == [want if want is None else pytest.approx(want, rel=1e-6, abs=1e-6) for want in exact_effects(mine)]


def test_a_title_is_decided_when_nobody_can_catch_up(spark):
    calendar = spark.createDataFrame(
        [(1, 1, 2024, 1, "full"), (2, 1, 2024, 2, "full"), (2, 1, 2024, 5, "full"), (3, 1, 2024, 3, "sprint"), (4, 1, 2024, None, "full")],
        "session_key long, series_key long, season long, round_number long, scoring string")
    rows = [(1, 1, 1, 1), (1, 2, 1, 2), (2, 1, 1, 1), (2, 3, 1, 2), (4, 9, 1, 1)]
    roster = spark.createDataFrame([(session, car, "ABC"[car % 3]) for session, car, *_ in rows], "session_key long, driver_number long, driver_name string")
    got = results.title_race(calendar, spark.createDataFrame(rows, "session_key long, driver_number long, revision long, position long"), roster)
    assert sorted(tuple(row)[2:] for row in got.collect()) == [
        (1, "A", 0, 3, 33, True, False), (1, "B", 25, 1, 58, True, False), (1, "C", 18, 2, 51, True, False),
        (2, "A", 18, 2, 26, False, True), (2, "B", 50, 1, 58, True, True), (2, "C", 18, 2, 26, False, True),
        (3, "A", 18, 2, 18, False, True), (3, "B", 50, 1, 50, True, True), (3, "C", 18, 2, 18, False, True)]


def test_changed_figures_pair_missing_keys_and_tell_added_rows(spark):
    schema = "name string, year long, laps long, best double"
    before = spark.createDataFrame([("a", 1, 5, 80.0), (None, 1, 3, None), ("gone", 1, 2, None), ("same", None, 1, 1.0)], schema)
    after = spark.createDataFrame([("a", 1, 5, 79.5), (None, 1, 3, 70.0), ("A", 1, 1, None), ("same", None, 1, 1.0)], schema)
    got = changes.changed_figures(before, after, ["name", "year"]).collect()
    assert sorted((tuple(row) for row in got), key=str) == sorted([
        ("a", 1, "best", 80.0, 79.5, "changed"), (None, 1, "best", None, 70.0, "changed"),
        ("gone", 1, "laps", 2.0, None, "removed"), ("A", 1, "laps", None, 1.0, "added")], key=str)


def test_features_know_only_races_of_the_year_before_the_start(spark):
    sessions = spark.createDataFrame(
        [(1, 1, "Race", "2023-05-01T12:00:00+00:00"), (2, 2, "Race", "2024-04-30T12:00:00+00:00"), (3, 3, "Race", "2024-04-30T12:00:00.000001+00:00"),
         (4, 3, "Qualifying", "2024-04-29T12:00:00+00:00"), (5, 3, "Qualifying", "2024-05-29T12:00:00+00:00"), (6, 3, "Race", None)],
        "session_key long, meeting_key long, session_type string, date_start string")
    rows = [(1, 7, 1, 9), (1, 7, 2, 3), (2, 7, 1, None), (3, 7, 1, 4), (3, 8, 1, 1), (6, 7, 1, 1)]
    roster = spark.createDataFrame([(session, 7, "A", None) for session in (1, 2, 3)], "session_key long, driver_number long, driver_name string, team_name string")
    laps = spark.createDataFrame([(4, 7, 80.0), (4, 8, 80.0), (4, 9, 79.0), (5, 7, 1.0)], "session_key long, driver_number long, lap_time_seconds double")
    got = features.podium_features(spark.createDataFrame(rows, "session_key long, driver_number long, revision long, position long"), sessions, roster, laps)
    assert sorted(tuple(row) for row in got.collect()) == [
        (1, 7, "A", None, None, 0, 0, None, 0, 0, True),
        (2, 7, "A", None, None, 1, 1, 3.0, 0, 0, False),  # exactly 365 days later
        (3, 7, "A", None, 2, 1, 0, None, 0, 0, False), (3, 8, None, None, 2, 0, 0, None, 0, 0, True)]
