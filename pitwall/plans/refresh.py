"""The end-to-end job: (optionally fetch and ingest the raw tables, then) rebuild the
cleaned and reporting tables.

Order and guarantees:

* the target namespace is created if absent;
* with a responses location, pending requests are fetched first (settled requests are
  never fetched again, so a stopped run resumes), and the six raw tables are ingested;
* silver tables are written before gold, and gold reads the *written* silver tables,
  so each plan runs once and later tables never recompute earlier ones;
* each table is replaced only after it is fully written (staging, then swap); a failure
  keeps the old table;
* every write is reported with its row and column counts, and the laps write also
  reports the lap audit, counted during the same write with an ``Observation``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import gold, silver
from pitwall.plans.ingest import ingest_endpoint
from pitwall.schemas import ENDPOINT_TABLES, PER_RACE_ENDPOINTS, PER_SEASON_ENDPOINTS, RESPONSES_SCHEMA
from pitwall.sinks.tables import WriteReport, create_namespace, new_namespace, replace_table
from pitwall.sources.fetch import Transport, fetch_responses, land_responses
from pitwall.sources.raw import RawTables
from pitwall.sources.responses import request_outcomes

DEFAULT_SEASONS = (2023, 2024, 2025)

# Tables rebuilt by every refresh, in write order.
REFRESHED_TABLES = ("silver_sessions", "silver_laps", "gold_driver_stats", "gold_circuit_stats",
                    "gold_constructor_performance")


# Laps and reporting tables are partitioned by season, so that one can be redone alone.
SEASON = "year"


@dataclass
class RefreshResult:
    writes: list[WriteReport]
    lap_audit: dict[str, int]

    def row_counts(self) -> dict[str, int]:
        return {w.table_name.rpartition(".")[2]: w.row_count for w in self.writes}


def season_requests(spark: SparkSession, seasons: Sequence[int]) -> DataFrame:
    """The per-season requests (meetings and sessions of each season)."""
    rows = [(e, f"year={y}", int(y)) for y in seasons for e in PER_SEASON_ENDPOINTS]
    return spark.createDataFrame(rows, "endpoint string, request_params string, request_year bigint")


def _fetch_pending(spark: SparkSession, responses_path: str, requests: DataFrame, transport: Transport) -> None:
    """Fetch the ``requests`` that are not settled yet and append their attempts."""
    landed = spark.read.schema(RESPONSES_SCHEMA).parquet(responses_path)
    outcomes = request_outcomes(landed).select("endpoint", "request_params", "final_attempt", "settled")
    plan = (requests.join(outcomes, on=["endpoint", "request_params"], how="left")
            .filter(F.coalesce(~F.col("settled"), F.lit(True)))
            .withColumn("first_attempt", (F.coalesce(F.col("final_attempt"), F.lit(0)) + 1).cast("int"))
            .drop("final_attempt", "settled"))
    # The plan is tiny, so Spark would put it into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    land_responses(fetch_responses(plan, transport, partitions=tasks), responses_path)


def ingest(spark: SparkSession, namespace: str, responses_path: str, seasons: Sequence[int] = DEFAULT_SEASONS,
           transport: Transport | None = None) -> list[WriteReport]:
    """Fetch what is still pending (when a transport is given) and load the raw tables."""
    create_namespace(spark, namespace)
    if transport is not None:
        landed = spark._jvm.org.apache.hadoop.fs.Path(responses_path)
        if not landed.getFileSystem(spark._jsc.hadoopConfiguration()).exists(landed):
            # Nothing has landed yet.  Any other trouble with the folder is an error further on.
            spark.createDataFrame([], RESPONSES_SCHEMA).write.mode("append").parquet(responses_path)
        _fetch_pending(spark, responses_path, season_requests(spark, seasons), transport)
    writes = []
    responses = spark.read.schema(RESPONSES_SCHEMA).parquet(responses_path)
    for endpoint in PER_SEASON_ENDPOINTS:
        season_rows = responses.filter(F.col("request_year").isin([int(y) for y in seasons]))
        report = ingest_endpoint(spark, season_rows, endpoint, namespace)
        if report:
            writes.append(report)
    races = spark.table(f"{namespace}.{ENDPOINT_TABLES['sessions']}").filter(
        F.col("session_type") == silver.RACE).select("session_key").distinct()
    if transport is not None:
        per_race = races.select(
            F.explode(F.array(*[F.lit(e) for e in PER_RACE_ENDPOINTS])).alias("endpoint"),
            F.concat(F.lit("session_key="), F.col("session_key").cast("string")).alias("request_params"),
            F.col("session_key").alias("request_session_key"))
        _fetch_pending(spark, responses_path, per_race, transport)
        responses = spark.read.schema(RESPONSES_SCHEMA).parquet(responses_path)
    # Races of other seasons may have landed too; neither their rows nor their failures count.
    responses = responses.join(races, F.col("request_session_key") == F.col("session_key"), "left_semi")
    for endpoint in ("drivers", "laps", "pit", "weather"):
        report = ingest_endpoint(spark, responses, endpoint, namespace)
        if report:
            writes.append(report)
    return writes


def reporting_tables(silver_laps: DataFrame, raw: RawTables, roster: DataFrame, sessions: DataFrame) -> dict[str, DataFrame]:
    """The reporting tables over ``silver_laps``, by name."""
    race = silver.race_laps(silver_laps)
    stops = gold.pit_stops_with_team(raw.pit_stops, roster, sessions)
    return {
        "gold_driver_stats": gold.driver_stats(race),
        "gold_circuit_stats": gold.circuit_stats(race, gold.session_weather(raw.weather)),
        "gold_constructor_performance": gold.constructor_performance(gold.team_pit_stats(stops), gold.team_lap_stats(race)),
    }


def rebuild(spark: SparkSession, namespace: str, raw: RawTables, table_format: str | None = None) -> RefreshResult:
    """Write the five cleaned and reporting tables of ``raw`` into ``namespace``."""
    create_namespace(spark, namespace)
    ns = namespace
    writes: list[WriteReport] = []

    def write(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        writes.append(replace_table(df, f"{ns}.{name}", table_format=table_format, partition_by=partition_by))
        return spark.table(f"{ns}.{name}")

    sessions = write(silver.silver_sessions(raw.sessions, raw.meetings), "silver_sessions")
    roster = silver.driver_roster(raw.drivers)
    audit = Observation("lap_audit")
    enriched = silver.enriched_laps(raw.laps, roster, sessions).observe(
        audit, F.count(F.lit(1)).alias("raw_laps"), F.count_if(silver.is_valid_lap()).alias("kept_laps"))
    laps = write(enriched.filter(silver.is_valid_lap()), "silver_laps", SEASON)
    counts = dict(audit.get)
    counts["dropped_laps"] = counts["raw_laps"] - counts["kept_laps"]

    for name, table in reporting_tables(laps, raw, roster, sessions).items():
        write(table, name, SEASON)
    return RefreshResult(writes, counts)


def refresh(spark: SparkSession, namespace: str, seasons: Sequence[int] = DEFAULT_SEASONS,
            raw_folder: str | None = None, responses_path: str | None = None,
            transport: Transport | None = None, table_format: str | None = None) -> RefreshResult:
    """The project's end-to-end job.

    Raw tables come from ``raw_folder`` when given; otherwise, with ``responses_path``,
    they are ingested into ``namespace`` first (fetching pending requests with
    ``transport`` when one is given); otherwise the raw tables already in ``namespace``
    are used.  ``seasons`` selects the season requests to fetch and ingest.
    """
    create_namespace(spark, namespace)
    ingested: list[WriteReport] = []
    if raw_folder:
        raw = RawTables.from_folder(spark, raw_folder)
    else:
        if responses_path:
            ingested = ingest(spark, namespace, responses_path, seasons, transport)
        raw = RawTables.from_namespace(spark, namespace)
    result = rebuild(spark, namespace, raw, table_format)
    result.writes = ingested + result.writes
    return result


def full_refresh(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Rebuild the five tables from the raw tables of ``folder``; one row per table written.

    Without a ``namespace``, a fresh one is created for this run, located under the
    session's shared checkpoint folder.
    """
    if namespace is None:
        namespace = new_namespace(spark, "refresh")
    result = refresh(spark, namespace, raw_folder=folder)
    counts = result.row_counts()
    return spark.createDataFrame([(t, counts[t]) for t in REFRESHED_TABLES], "table_name string, row_count bigint")
