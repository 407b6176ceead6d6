"""Data-quality reports on the raw tables: what cannot be attributed, what repeats,
what conflicts, and what arrives late.

Each report aggregates the large table to one row per key before it joins, so the
joins see key-level tables, never raw laps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import instant
from pitwall.operators.pick import order_struct
from pitwall.operators.repeats import REPEATS, marked_repeats
from pitwall.plans.silver import RACE, ROSTER_FIELDS

CAR = ["session_key", "driver_number"]


def roster_conflicts(drivers: DataFrame) -> DataFrame:
    """(session, car) entries with more than one distinct roster tuple (NULL equals NULL)."""
    tup = F.struct(*ROSTER_FIELDS)
    return (
        drivers.groupBy(*CAR).agg(
            F.count(F.lit(1)).alias("roster_rows"),
            F.count_distinct(tup).alias("variants"),
            F.array_sort(F.collect_set("team_name")).alias("team_names"),
        )
        .filter(F.col("variants") > 1)
    )


def team_changes(roster: DataFrame, sessions: DataFrame) -> DataFrame:
    """Drivers with more than one distinct non-NULL team within a season."""
    years = sessions.select("session_key", "year").distinct()
    rows = roster.join(years, on="session_key").filter(F.col("driver_name").isNotNull() & F.col("year").isNotNull())
    return (
        rows.groupBy("driver_name", "year").agg(
            F.count_distinct("team_name").alias("teams"),
            F.array_sort(F.collect_set("team_name")).alias("team_names"),
            F.count_distinct("session_key").alias("sessions"),
        )
        .filter(F.col("teams") > 1)
    )


def _orphans(rows: DataFrame, sessions: DataFrame, drivers: DataFrame, count_name: str) -> DataFrame:
    per_car = rows.groupBy(*CAR).agg(F.count(F.lit(1)).alias(count_name))
    known_sessions = sessions.select("session_key").distinct().withColumn("_session", F.lit(True))
    rostered = drivers.select(*CAR).distinct().withColumn("_roster", F.lit(True))
    joined = per_car.join(known_sessions, on="session_key", how="left").join(rostered, on=CAR, how="left")
    reason = (F.when(F.col("_session").isNull(), F.lit("no_session"))
              .when(F.col("_roster").isNull(), F.lit("no_roster")))
    return joined.select(*CAR, reason.alias("reason"), count_name).filter(F.col("reason").isNotNull())


def orphan_laps(laps: DataFrame, sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Cars whose laps have no session row ('no_session') or no roster row ('no_roster')."""
    return _orphans(laps, sessions, drivers, "laps")


def orphan_pit_stops(pit_stops: DataFrame, sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """As :func:`orphan_laps`, for pit stops."""
    return _orphans(pit_stops, sessions, drivers, "stops")


def sessions_without_meeting(sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """Sessions with a row whose meeting_key is NULL or unknown to the meetings feed."""
    known = meetings.select("meeting_key").distinct().withColumn("_known", F.lit(True))
    flagged = sessions.join(known, on="meeting_key", how="left")
    orphan = F.col("_known").isNull()
    pick = F.min(F.when(orphan, order_struct(["meeting_key", "session_type"],
                                             carry=["meeting_key", "session_type"])))
    agg = flagged.groupBy("session_key").agg(F.count(F.lit(1)).alias("copies"), pick.alias("p"))
    return agg.filter(F.col("p").isNotNull()).select(
        "session_key", F.col("p.meeting_key").alias("meeting_key"),
        F.col("p.session_type").alias("session_type"), "copies")


def duplicate_laps(laps: DataFrame) -> DataFrame:
    """Distinct raw lap rows delivered more than once (every column equal, NULL equal
    NULL, NaN equal NaN, lists element by element), with their number of copies."""
    grouped = marked_repeats(laps).filter(REPEATS).groupBy(*laps.columns).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.filter(F.col("copies") > 1).select("session_key", "driver_number", "lap_number", "copies")


def dedupe_laps(laps: DataFrame) -> DataFrame:
    """One row per distinct raw lap row; idempotent."""
    marked = marked_repeats(laps)
    alone = marked.filter(~F.col(REPEATS)).drop(REPEATS)
    return alone.unionByName(marked.filter(REPEATS).drop(REPEATS).distinct())


def lap_rejection_reasons(enriched: DataFrame) -> DataFrame:
    """Enriched laps by cleaning outcome: 'no_time', 'non_positive' or 'kept'."""
    t = F.col("lap_time_seconds")
    reason = F.when(t.isNull(), F.lit("no_time")).when(t <= 0, F.lit("non_positive")).otherwise(F.lit("kept"))
    return enriched.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("laps"))


def weather_coverage(sessions: DataFrame, weather: DataFrame) -> DataFrame:
    """For each race session: readings, their time span and rainy readings (0 if none)."""
    races = sessions.filter(F.col("session_type") == RACE).select("session_key").distinct()
    per_session = weather.withColumn("_t", instant("date")).groupBy("session_key").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("_t").alias("first_reading"),
        F.max("_t").alias("last_reading"),
        F.count_if(F.col("rainfall") == 1).alias("rain_readings"),
    )
    return races.join(per_session, on="session_key", how="left").select(
        "session_key",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "first_reading", "last_reading",
        F.coalesce("rain_readings", F.lit(0)).alias("rain_readings"),
    )


def approx_unique_laps(laps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Raw rows and an estimate of distinct (driver_number, lap_number) per session.

    A HyperLogLog++ sketch per session (relative standard deviation ``rsd``) merges
    map-side, so its cost does not depend on how laps spread over sessions.
    """
    lap_id = F.when(F.col("lap_number").isNotNull(), F.struct("driver_number", "lap_number"))
    return laps.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct(lap_id, rsd).alias("est_unique_laps"),
    )


def pit_lap_alignment(pit_stops: DataFrame, laps: DataFrame) -> DataFrame:
    """Pit-stop feed against the laps' pit-out flags, per car and session.

    stops: stops with a lap number; matched_stops: those followed by a pit-out lap;
    out_laps: distinct pit-out lap numbers above 1; unmatched_out_laps: out laps with no
    stop on the lap before.
    """
    zero = F.lit(0).cast("bigint")
    stops_by_lap = (pit_stops.filter(F.col("lap_number").isNotNull())
                    .groupBy(*CAR, "lap_number").agg(F.count(F.lit(1)).alias("n")))
    flagged = laps.filter(F.col("is_pit_out_lap"))
    out_laps = flagged.filter(F.col("lap_number").isNotNull()).select(*CAR, "lap_number").distinct()

    stops = pit_stops.groupBy(*CAR).agg(F.count("lap_number").alias("stops"))
    matched = (stops_by_lap.join(out_laps.withColumn("lap_number", F.col("lap_number") - 1),
                                 on=[*CAR, "lap_number"], how="left_semi")
               .groupBy(*CAR).agg(F.sum("n").alias("matched_stops")))
    later_out = out_laps.filter(F.col("lap_number") > 1)
    outs = later_out.groupBy(*CAR).agg(F.count(F.lit(1)).alias("out_laps"))
    unmatched = (later_out.join(stops_by_lap.select(*CAR, (F.col("lap_number") + 1).alias("lap_number")),
                                on=[*CAR, "lap_number"], how="left_anti")
                 .groupBy(*CAR).agg(F.count(F.lit(1)).alias("unmatched_out_laps")))
    present = flagged.select(*CAR).distinct()

    metrics = ["stops", "matched_stops", "out_laps", "unmatched_out_laps"]

    def part(df: DataFrame, name: str | None) -> DataFrame:
        return df.select(*CAR, *[(F.col(m) if m == name else zero).alias(m) for m in metrics])

    parts = [part(stops, "stops"), part(matched, "matched_stops"), part(outs, "out_laps"),
             part(unmatched, "unmatched_out_laps"), part(present, None)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*CAR).agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])


def late_laps(laps: DataFrame, rows_per_bucket: int = 100_000) -> DataFrame:
    """Laps that arrived after a lap of the same session that started later.

    Arrival order is the order of rows in the landed files (file name, then row index).
    For each lap, the latest start among earlier arrivals of its session is the larger of
    (a) the maximum over earlier arrival buckets of ``rows_per_bucket`` rows, taken from a
    per-(session, bucket) table, and (b) a running maximum inside its own bucket.  No
    window ever spans more than one bucket of one session.

    Columns: session_key, driver_number, lap_number, lap_start, arrival_file,
    arrival_row, latest_earlier_start, lateness_sec (how long before that later-starting
    lap this one started).
    """
    rows = (laps.select(*CAR, "lap_number", instant("date_start").alias("lap_start"),
                        F.col("_metadata.file_name").alias("arrival_file"),
                        F.col("_metadata.row_index").alias("arrival_row"))
            .filter(F.col("lap_start").isNotNull())
            .withColumn("_bucket", F.floor(F.col("arrival_row") / rows_per_bucket)))
    bucket_max = rows.groupBy("session_key", "arrival_file", "_bucket").agg(F.max("lap_start").alias("_bmax"))
    before = Window.partitionBy("session_key").orderBy("arrival_file", "_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    prior_buckets = bucket_max.withColumn("_prior", F.max("_bmax").over(before)).drop("_bmax")
    within = Window.partitionBy("session_key", "arrival_file", "_bucket").orderBy("arrival_row").rowsBetween(
        Window.unboundedPreceding, -1)
    scored = (rows.withColumn("_within", F.max("lap_start").over(within))
              .join(prior_buckets, on=["session_key", "arrival_file", "_bucket"], how="left"))
    latest = F.greatest("_within", "_prior")
    return (scored.withColumn("latest_earlier_start", latest)
            .filter(F.col("latest_earlier_start") > F.col("lap_start"))
            .select(*CAR, "lap_number", "lap_start", "arrival_file", "arrival_row", "latest_earlier_start",
                    ((F.unix_micros("latest_earlier_start") - F.unix_micros("lap_start")) / 1e6)
                    .alias("lateness_sec")))
