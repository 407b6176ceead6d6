"""Streaming jobs run over a folder of raw tables, as ``(spark, folder)`` functions.

Each run reads the folder's landed files as a stream until everything available is
processed (``availableNow``), writes into a fresh run folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``), and returns the resulting table.  Calling
the ``start_*`` functions again with the same output and checkpoint resumes the stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import silver
from pitwall.session import checkpoint_root, ensure_checkpoint_dir
from pitwall.sources.raw import RawTables
from pitwall.streaming import laps, responses, weather
from pitwall.streaming.sinks import latest_rows

STREAM_SILVER_COLUMNS = ("session_key", "driver_number", "lap_number", "lap_duration", "lap_time_seconds",
                         "is_pit_lap", "driver_name", "team_name", "session_type", "year", "circuit")


def run_folder(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh (output, checkpoint) pair for one run of stream ``name``."""
    base = f"{checkpoint_root(spark)}/pitwall-streams/{name}-{uuid.uuid4().hex[:12]}"
    return f"{base}/output", f"{base}/checkpoint"


def static_context(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Roster and cleaned sessions, written once to the shared checkpoint folder so
    that micro-batches read them instead of recomputing them from the raw tables."""
    ensure_checkpoint_dir(spark)
    raw = RawTables.from_folder(spark, folder)
    roster = silver.driver_roster(raw.drivers).checkpoint()
    sessions = silver.silver_sessions(raw.sessions, raw.meetings).checkpoint()
    return roster, sessions


def landed_files(spark: SparkSession, folder: str, table: str) -> tuple[str, str | None]:
    """Path and file name filter of a table's stream, be the table one file or a folder of them."""
    path = f"{folder}/{table}.parquet"
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    if found.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory():
        return path, None
    return folder, f"{table}.parquet"


def _cleaned_stream(spark: SparkSession, folder: str) -> DataFrame:
    roster, sessions = static_context(spark, folder)
    stream = laps.read_laps_stream(spark, *landed_files(spark, folder, "bronze_laps"))
    return laps.clean_laps_stream(stream, roster, sessions)


def streaming_silver_laps(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = run_folder(spark, "silver_laps")
    laps.start_silver_laps(_cleaned_stream(spark, folder), out, ckpt).awaitTermination()
    return spark.read.parquet(out).select(*STREAM_SILVER_COLUMNS)


def streaming_session_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = run_folder(spark, "leaderboard")
    laps.start_leaderboard(_cleaned_stream(spark, folder), out, ckpt).awaitTermination()
    return latest_rows(spark, out, ["session_key", "driver_number"])


def streaming_weather_windows(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = run_folder(spark, "weather_windows")
    stream = weather.read_weather_stream(spark, *landed_files(spark, folder, "bronze_weather"))
    weather.start_weather_windows(stream, out, ckpt).awaitTermination()
    return latest_rows(spark, out, ["session_key", "window_start"])


def streaming_ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = run_folder(spark, "ingest_responses")
    stream = responses.read_responses_stream(spark, *landed_files(spark, folder, "api_responses"))
    responses.start_decode(stream, "laps", out, ckpt).awaitTermination()
    return responses.decoded_records(spark, out, "laps")
