"""The end-to-end job: table counts, reruns, failures and resumed ingestion."""

from __future__ import annotations

import json
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pitwall.plans.refresh import REFRESHED_TABLES, full_refresh, refresh
from pitwall.plans.refresh_sql import FULL_REFRESH_SQL
from pitwall.sources.raw import RawTables
from tests.conftest import assert_same_rows


def test_full_refresh_counts_match_sql(spark, sf001):
    assert_same_rows(full_refresh(spark, sf001), sf001, FULL_REFRESH_SQL)


def test_second_run_writes_the_same_tables(spark, odd):
    ns = f"refresh_{uuid.uuid4().hex[:8]}"
    refresh(spark, ns, raw_folder=odd)
    first = {t: spark.table(f"{ns}.{t}").collect() for t in REFRESHED_TABLES}
    refresh(spark, ns, raw_folder=odd)
    for t in REFRESHED_TABLES:
        again = spark.table(f"{ns}.{t}")
        assert again.exceptAll(spark.createDataFrame(first[t], again.schema)).count() == 0
        assert again.count() == len(first[t])


def test_failed_write_keeps_old_table(spark, sf0001):
    ns = f"refresh_{uuid.uuid4().hex[:8]}"
    refresh(spark, ns, raw_folder=sf0001)
    before = spark.table(f"{ns}.silver_sessions").count()
    raw = RawTables.from_folder(spark, sf0001)
    # Made-up broken input: a start time that is not a time.
    broken = raw.sessions.withColumn("date_start", F.lit("not a time"))
    bad = RawTables(raw.meetings, broken, raw.drivers, raw.laps, raw.pit_stops, raw.weather)
    from pitwall.plans.refresh import rebuild
    with pytest.raises(Exception):
        rebuild(spark, ns, bad)
    assert spark.table(f"{ns}.silver_sessions").count() == before


class CannedTransport:
    """Answers made up for the test: two seasons of one meeting and one race, and a
    rate-limit answer for the laps of that race until ``fail_laps`` is False."""

    def __init__(self, fail_laps: bool):
        self.fail_laps = fail_laps

    def __call__(self, request):
        ep, params = request["endpoint"], request["request_params"]
        if ep == "meetings":
            year = int(params.split("=")[1])
            return 200, json.dumps([{"meeting_key": year, "meeting_name": f"GP {year}", "year": year}])
        if ep == "sessions":
            year = int(params.split("=")[1])
            return 200, json.dumps([{"session_key": year * 10, "meeting_key": year, "session_type": "Race",
                                     "year": year, "date_start": f"{year}-05-01T12:00:00+00:00",
                                     "date_end": f"{year}-05-01T14:00:00+00:00", "circuit_short_name": "Alpha"}])
        key = int(params.split("=")[1])
        if ep == "drivers":
            return 200, json.dumps([{"session_key": key, "driver_number": 1, "full_name": "Ann Ash",
                                     "team_name": "Red"}])
        if ep == "laps":
            if self.fail_laps:
                return 429, None
            return 200, json.dumps([{"session_key": key, "driver_number": 1, "lap_number": n,
                                     "lap_duration": "9%d.5" % n, "is_pit_out_lap": False} for n in (1, 2)])
        if ep == "pit":
            return 404, json.dumps({"detail": "none"})
        return 200, json.dumps([{"session_key": key, "air_temperature": 20, "rainfall": 0,
                                 "date": "2024-05-01T12:00:00+00:00"}])
