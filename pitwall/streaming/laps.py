"""Streaming cleaned laps and the live per-car leaderboard.

The raw laps are read as a file stream with a declared schema; the roster and the
sessions are static tables joined to every micro-batch (a stream-static left join),
so the cleaned rows equal those of the batch :func:`pitwall.plans.silver.silver_laps`.
Progress lives in the checkpoint; the file sink's commit log makes the append
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.plans.silver import enriched_laps, is_valid_lap
from pitwall.schemas import LAPS_SCHEMA
from pitwall.streaming.sinks import latest_by, write_update_batches


def read_laps_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw laps files landing under ``path`` as a stream (declared schema)."""
    reader = spark.readStream.schema(LAPS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def clean_laps_stream(laps_stream: DataFrame, roster: DataFrame, silver_sessions_df: DataFrame) -> DataFrame:
    """Valid enriched laps of the stream, with every silver_laps column."""
    return enriched_laps(laps_stream, roster, silver_sessions_df).filter(is_valid_lap())


def start_silver_laps(cleaned: DataFrame, output_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append cleaned laps to the Parquet table at ``output_path``."""
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output_path)


def session_leaderboard(cleaned: DataFrame) -> DataFrame:
    """Per (session, car): valid laps so far, best lap time, latest lap number."""
    return cleaned.groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("lap_time_seconds").alias("best_lap_sec"),
        F.max("lap_number").alias("last_lap_number"),
    )


def start_leaderboard(cleaned: DataFrame, output_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the leaderboard as update batches under ``output_path``.

    No watermark: a late lap still updates its car's row.  State holds one row per car
    and session.  Read the current board with
    ``latest_rows(spark, output_path, ["session_key", "driver_number"])``.
    """
    writer = (session_leaderboard(cleaned).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_update_batches(output_path, latest_by("session_key", "driver_number"))))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
