"""Decoding landed laps responses as the fetcher appends them.

Nobody knows on arrival whether an attempt is a request's last one.  So the table shows each
request by its largest attempt landed so far: a newer attempt replaces the rows of an
older one, even if it brings none, and an older one that lands late changes nothing.

Each micro-batch writes one row per request, with the decoded records as a list.  Bodies are
never shuffled or kept in state: which attempt counts is decided from request and attempt
numbers alone, within the batch when it is written and over all batches when the table is
read.  Only a status-200 response whose body is a complete JSON array yields records; other
requests are left to the validation report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwall.schemas import ENDPOINT_FIELDS, RESPONSES_SCHEMA
from pitwall.sources.responses import REQUEST, body_is_array, record_struct, request_outcomes, typed
from pitwall.streaming.sinks import MERGE_EVERY, read_updates, write_update_batches


def read_responses_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def decoded_requests(responses: DataFrame, endpoint: str) -> DataFrame:
    """One row per request of ``endpoint`` with its largest attempt and that attempt's records, NULL if it has none."""
    landed = responses.filter(F.col("endpoint") == endpoint)
    final = request_outcomes(landed).select("response_id")
    usable = F.when((F.col("status") == 200) & body_is_array(), F.col("body"))
    return landed.join(final, "response_id", "left_semi").select(
        *REQUEST, "attempt", F.from_json(usable, T.ArrayType(record_struct(endpoint, False))).alias("records"))


def largest_attempts(updates: DataFrame) -> DataFrame:
    """Keeps the largest attempt of every request; of one that landed twice, the first landing."""
    landing = F.struct(F.col("attempt"), (-F.col("batch_id")).alias("landed"))
    final = (updates.groupBy(*REQUEST).agg(F.max(landing).alias("final"))
             .select(*REQUEST, "final.attempt", (-F.col("final.landed")).alias("batch_id")))
    return updates.join(final, [*REQUEST, "attempt", "batch_id"], "left_semi")


def start_decode(responses: DataFrame, endpoint: str, output_path: str, checkpoint: str, available_now: bool = True,
                 merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Decode a stream of responses into the table at ``output_path``; read it with :func:`decoded_records`."""
    write = write_update_batches(output_path, largest_attempts, merge_every)
    writer = responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write(decoded_requests(batch, endpoint), batch_id))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def decoded_records(spark: SparkSession, path: str, endpoint: str) -> DataFrame:
    """The records of every request as of now, typed as in the batch ingestion."""
    records = largest_attempts(read_updates(spark, path)).select(F.explode("records").alias("r"))
    return records.select(*[typed(F.col(f"r.{name}"), dtype).alias(name) for name, dtype in ENDPOINT_FIELDS[endpoint]])
