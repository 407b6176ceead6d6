"""Streaming ten-minute weather windows per session.

Readings are grouped into tumbling windows aligned to whole ten minutes of UTC.  No
watermark is set because every reading must count however late it arrives, so the
state keeps one row per (session, window); the result equals the batch aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions import any_flag, half_up_mean, try_instant
from pitwall.schemas import WEATHER_SCHEMA
from pitwall.streaming.sinks import latest_by, write_update_batches


def read_weather_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(WEATHER_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def weather_windows(readings: DataFrame, minutes: int = 10) -> DataFrame:
    """Per (session, window start): readings, mean temperatures (1 decimal), rain flag.

    Works on a stream or a batch DataFrame; readings with a NULL or unparseable date are
    dropped.
    """
    timed = readings.withColumn("_t", try_instant("date")).filter(F.col("_t").isNotNull())
    agg = timed.groupBy("session_key", F.window("_t", f"{minutes} minutes").alias("_w")).agg(
        F.count(F.lit(1)).alias("readings"),
        half_up_mean("air_temperature", 1).alias("avg_air_temp"),
        half_up_mean("track_temperature", 1).alias("avg_track_temp"),
        any_flag(F.col("rainfall") == 1).alias("rain"),
    )
    return agg.select("session_key", F.col("_w.start").alias("window_start"), "readings",
                      "avg_air_temp", "avg_track_temp", "rain")


def start_weather_windows(readings: DataFrame, output_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    writer = (weather_windows(readings).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_update_batches(output_path, latest_by("session_key", "window_start"))))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
