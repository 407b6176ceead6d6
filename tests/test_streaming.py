"""Streaming jobs: final results equal the batch statements, and restarts neither lose
nor duplicate rows."""

from __future__ import annotations

import itertools
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.plans import silver
from pitwall.sources.raw import RawTables, read_responses, read_table
from pitwall.sources.responses import decode_records
from pitwall.streaming import jobs, jobs_sql, laps, weather
from pitwall.streaming import responses as decode
from pitwall.streaming.sinks import latest_by, latest_rows, update_folders, write_update_batches
from tests.conftest import assert_same_rows

CASES = {
    "streaming_silver_laps": jobs_sql.STREAMING_SILVER_LAPS_SQL,
    "streaming_session_leaderboard": jobs_sql.STREAMING_SESSION_LEADERBOARD_SQL,
    "streaming_weather_windows": jobs_sql.STREAMING_WEATHER_WINDOWS_SQL,
    "streaming_ingest_responses": jobs_sql.STREAMING_INGEST_RESPONSES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, CASES[name])


def _land_in_rounds(spark, df, landing, rounds):
    """Write ``df`` as separate files, one round at a time, out of arrival order."""
    parts = df.withColumn("_r", F.abs(F.xxhash64(*df.columns)) % rounds)
    for r in reversed(range(rounds)):
        yield parts.filter(F.col("_r") == r).drop("_r").write.mode("append").parquet(landing)


def test_restart_resumes_without_loss_or_duplicates(spark, odd):
    root = tempfile.mkdtemp(prefix="pitwall-stream-test-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    board_out, board_ckpt = f"{root}/board", f"{root}/board_ckpt"
    raw = RawTables.from_folder(spark, odd)
    roster = silver.driver_roster(raw.drivers)
    sessions = silver.silver_sessions(raw.sessions, raw.meetings)
    for _ in _land_in_rounds(spark, raw.laps, landing, 3):
        stream = laps.read_laps_stream(spark, landing)
        cleaned = laps.clean_laps_stream(stream, roster, sessions)
        laps.start_silver_laps(cleaned, out, ckpt).awaitTermination()
        laps.start_leaderboard(cleaned, board_out, board_ckpt).awaitTermination()
    batch = silver.silver_laps(raw.laps, roster, sessions)
    streamed = spark.read.parquet(out).select(*batch.columns)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    board = latest_rows(spark, board_out, ["session_key", "driver_number"])
    expected = laps.session_leaderboard(batch)
    assert board.exceptAll(expected).count() == 0 and expected.exceptAll(board).count() == 0


def test_late_weather_readings_still_count(spark, odd):
    root = tempfile.mkdtemp(prefix="pitwall-weather-test-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    readings = read_table(spark, odd, "bronze_weather")
    for _ in _land_in_rounds(spark, readings, landing, 4):
        stream = weather.read_weather_stream(spark, landing)
        weather.start_weather_windows(stream, out, ckpt).awaitTermination()
    got = latest_rows(spark, out, ["session_key", "window_start"])
    want = weather.weather_windows(readings)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_decoding_stream_shows_each_request_by_its_largest_attempt(spark, sf0001, tmp_path):
    landing, out, ckpt = (f"{tmp_path}/{name}" for name in ("landing", "out", "ckpt"))
    landed = read_responses(spark, sf0001).filter("endpoint = 'laps'")
    like = landed.limit(1)
    number = itertools.count()

    def land(*attempts):
        """Land (request, attempt, status, laps of the body), made up for the test, and run the stream."""
        for request, attempt, status, laps in attempts:
            body = json.dumps([{"session_key": request, "driver_number": 1, "lap_number": lap} for lap in laps])
            like.withColumns({
                "response_id": F.lit(next(number)).cast("long"), "request_params": F.lit(f"session_key={request}"),
                "attempt": F.lit(attempt), "status": F.lit(status), "body": F.lit(body if status == 200 else None).cast("string"),
            }).write.mode("append").parquet(landing)
        decode.start_decode(decode.read_responses_stream(spark, landing), "laps", out, ckpt, merge_every=2).awaitTermination()
        return sorted((r.session_key, r.lap_number) for r in decode.decoded_records(spark, out, "laps").collect())

    assert land((1, 1, 200, [1, 2]), (2, 1, 500, []), (3, 2, 200, [7, 7])) == [(1, 1), (1, 2), (3, 7), (3, 7)]
    assert land((1, 2, 200, [3]), (2, 2, 200, [4]), (3, 1, 200, [8])) == [(1, 3), (2, 4), (3, 7), (3, 7)]
    assert land((1, 2, 200, [3])) == [(1, 3), (2, 4), (3, 7), (3, 7)]  # landed twice
    assert land((2, 3, 500, []), (3, 3, 200, [])) == [(1, 3)]
    assert land() == [(1, 3)]
    assert len(update_folders(spark, out)) <= 2


def test_decoding_stream_equals_the_batch_load_after_restarts(spark, sf001, tmp_path):
    landing, out, ckpt = (f"{tmp_path}/{name}" for name in ("landing", "out", "ckpt"))
    landed = read_responses(spark, sf001)
    for _ in _land_in_rounds(spark, landed, landing, 3):
        decode.start_decode(decode.read_responses_stream(spark, landing), "laps", out, ckpt).awaitTermination()
    got, want = decode.decoded_records(spark, out, "laps"), decode_records(landed, "laps")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merged_updates_equal_all_updates(spark, tmp_path):
    write = write_update_batches(f"{tmp_path}/table", latest_by("key"), merge_every=3)
    for batch_id in range(8):
        write(spark.createDataFrame([(batch_id % 3, batch_id), (9, batch_id)], "key int, value int"), batch_id)
    write(spark.createDataFrame([(1, 7), (9, 7)], "key int, value int"), 7)  # replayed after a failure
    assert sorted(latest_rows(spark, f"{tmp_path}/table", ["key"]).collect()) == [(0, 6), (1, 7), (2, 5), (9, 7)]
    assert [folder.split("/")[-1] for folder in update_folders(spark, f"{tmp_path}/table")] == [
        "batch-000000000006", "batch-000000000007", "merged-000000000005"]


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    for table in ("bronze_laps", "bronze_drivers", "bronze_sessions", "bronze_meetings", "bronze_weather",
                  "bronze_pit_stops"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.streaming_weather_windows, jobs.streaming_silver_laps):
        rows = lambda folder: sorted(job(spark, str(folder)).collect(), key=str)
        assert rows(tmp_path) == rows(sf0001)
