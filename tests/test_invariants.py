"""Invariants: partitioning and row order do not change results, totals add up, and no
plan evaluates Python or pairs rows without a key."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from pitwall import reports
from pitwall.plans import gold, silver
from pitwall.sources.raw import RawTables


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gold_tables_do_not_depend_on_partitioning_or_order(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    shuffled = RawTables(raw.meetings.repartition(3), raw.sessions.orderBy(F.rand(1)),
                         raw.drivers.repartition(5, "team_name"), raw.laps.repartition(11).orderBy(F.rand(2)),
                         raw.pit_stops.repartition(2), raw.weather.repartition(4))
    for tables in (raw, shuffled):
        sessions = silver.silver_sessions(tables.sessions, tables.meetings)
        roster = silver.driver_roster(tables.drivers)
        race = silver.race_laps(silver.silver_laps(tables.laps, roster, sessions))
        stops = gold.pit_stops_with_team(tables.pit_stops, roster, sessions)
        result = (gold.driver_stats(race), gold.circuit_stats(race, gold.session_weather(tables.weather)),
                  gold.constructor_performance(gold.team_pit_stats(stops), gold.team_lap_stats(race)))
        if tables is raw:
            first = result
    for a, b in zip(first, result):
        _same(a, b)


def test_totals_add_up(spark, odd):
    race = reports.race_laps(spark, odd)
    n = race.count()
    assert reports.gold_circuit_stats(spark, odd).agg(F.sum("total_laps")).first()[0] == n
    assert reports.team_lap_stats(spark, odd).agg(F.sum("team_total_laps")).first()[0] == n
    assert reports.lap_time_histogram(spark, odd).agg(F.sum("laps")).first()[0] == race.filter(
        F.col("circuit").isNotNull()).count()
    audit = reports.lap_audit(spark, odd).first()
    reasons = {r.reason: r.laps for r in reports.lap_rejection_reasons(spark, odd).collect()}
    assert sum(reasons.values()) == audit.raw_laps and reasons["kept"] == audit.kept_laps


def test_joins_to_unique_keys_keep_row_counts(spark, odd):
    raw = RawTables.from_folder(spark, odd)
    roster = silver.driver_roster(raw.drivers)
    assert roster.count() == raw.drivers.select("session_key", "driver_number").distinct().count()
    laps_with_roster = raw.laps.join(roster, on=["session_key", "driver_number"], how="left")
    assert laps_with_roster.count() == raw.laps.count()


REPORTS = sorted(n for n, f in vars(reports).items()
                 if inspect.isfunction(f) and f.__module__ == reports.__name__ and not n.startswith("_")
                 and n not in {"full_refresh", "podium_prediction", "driver_circuit_pace_model", "driver_strength_ratings"})

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", REPORTS)
def test_plans_stay_in_the_jvm_and_join_on_keys(spark, sf0001, name):
    plan = getattr(reports, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


PER_CAR_RUNNING = ["lap_deltas", "stint_summary", "tyre_degradation", "race_gap_chart", "position_changes"]


def _windows(plan: str) -> list[tuple[set[str], str]]:
    """(partition columns, order text) of every Window operator in a plan's text."""
    found = []
    for line in plan.splitlines():
        at = line.find("Window [")
        if at < 0:
            continue
        parts = line[at:].split("], [")
        partition = {re.sub(r"#\d+L?$", "", c.strip()) for c in parts[1].rstrip("]").split(",") if c.strip()}
        order = parts[2] if len(parts) > 2 else ""
        found.append((partition, order))
    return found


@pytest.mark.parametrize("name", PER_CAR_RUNNING)
def test_per_car_windows_only_run_over_block_totals(spark, sf0001, name):
    """A car's laps are only windowed one block of lap numbers at a time; a window over a
    whole car is allowed on the table of block totals alone (ordered by block)."""
    plan = getattr(reports, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    windows = _windows(plan)
    assert windows
    for partition, order in windows:
        if partition == {"session_key", "driver_number"}:
            assert order.startswith("_blk"), (partition, order)
