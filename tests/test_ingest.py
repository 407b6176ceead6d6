"""Ingestion from landed responses: settling, decoding and the guarded table writes."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pitwall.reports import Layers
from pitwall.schemas import RESPONSES_SCHEMA
from pitwall.sources.responses import decode_records, pending_requests, response_validation

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def responses(spark, rows):
    """Landed responses made up for the test: (id, endpoint, params, year, key, attempt, status, body)."""
    full = [(i, e, p, y, k, a, s, T0 + dt.timedelta(seconds=i), b) for (i, e, p, y, k, a, s, b) in rows]
    return spark.createDataFrame(full, RESPONSES_SCHEMA)


def test_meetings_are_stamped_with_the_requested_season(spark):
    df = responses(spark, [
        (1, "meetings", "year=2024", 2024, None, 1, 200,
         '[{"meeting_key": 7, "meeting_name": "Alpha GP", "year": 1999}, {"meeting_key": "8"}]'),
    ])
    rows = sorted(tuple(r) for r in decode_records(df, "meetings").collect())
    assert rows == [(7, "Alpha GP", 2024, None, None, None), (8, None, 2024, None, None, None)]


def test_final_attempt_decides_and_twice_landed_counts_once(spark):
    lap = '{"session_key": 10, "driver_number": 1, "lap_number": 1, "lap_duration": "91.234"}'
    df = responses(spark, [
        (1, "laps", "session_key=10", None, 10, 1, 429, '{"detail": "slow down"}'),
        (2, "laps", "session_key=10", None, 10, 2, 200, f"[{lap}, {lap}]"),
        (3, "laps", "session_key=10", None, 10, 2, 200, f"[{lap}, {lap}]"),
        (4, "laps", "session_key=11", None, 11, 1, 404, '{"detail": "not found"}'),
        (5, "laps", "session_key=12", None, 12, 1, 200, "[]"),
    ])
    rows = [tuple(r) for r in decode_records(df, "laps").collect()]
    assert rows == [(10, 1, 1, None, None, None, 91.234, None)] * 2
    assert response_validation(df).count() == 0


def test_failures_are_quarantined(spark):
    df = responses(spark, [
        (1, "pit", "session_key=10", None, 10, 1, 200, '[{"session_key": 10, "driver_'),
        (2, "pit", "session_key=11", None, 11, 1, 200, '[]'),
        (3, "pit", "session_key=11", None, 11, 2, 503, None),
        (4, "pit", "session_key=12", None, 12, 1, 200, None),
        (5, "pit", "session_key=13", None, 13, 1, 200, '{"error": "oops"}'),
    ])
    got = {(r.request_params, r.attempts, r.final_status, r.reason) for r in response_validation(df).collect()}
    assert got == {
        ("session_key=10", 1, 200, "malformed_body"),
        ("session_key=11", 2, 503, "http_status"),
        ("session_key=12", 1, 200, "malformed_body"),
        ("session_key=13", 1, 200, "malformed_body"),
    }
    assert decode_records(df, "pit").count() == 0


def test_pending_requests_lists_unsettled_and_unfetched(spark):
    df = responses(spark, [
        (1, "laps", "session_key=10", None, 10, 1, 200, "[]"),
        (2, "pit", "session_key=10", None, 10, 1, 500, None),
    ])
    keys = spark.createDataFrame([(10,), (20,)], "session_key bigint")
    got = {(r.endpoint, r.request_params, r.attempts, r.last_status) for r in pending_requests(df, keys).collect()}
    assert ("laps", "session_key=10", 1, 200) not in {g[:2] + g[2:] for g in got}
    assert ("pit", "session_key=10", 1, 500) in got
    assert ("laps", "session_key=20", 0, None) in got
    assert len(got) == 3 + 4  # pit, drivers and weather of 10 (two never fetched) + four of 20


def test_text_that_is_no_number_becomes_null(spark):
    # A made-up laps body with a duration sent as the text "None".
    df = responses(spark, [(1, "laps", "session_key=10", None, 10, 1, 200,
                            '[{"session_key": 10, "driver_number": "7", "lap_duration": "None", '
                            '"duration_sector_1": "31.5", "is_pit_out_lap": "true"}]')])
    assert [tuple(r) for r in decode_records(df, "laps").collect()] == [(10, 7, None, 31.5, None, None, None, True)]
