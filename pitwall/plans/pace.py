"""Pace analytics over the cleaned laps: per car and session, per season, per circuit.

Per-lap running values (deltas, stints, cumulative race time) run over laps first
reduced to one row per (session, car, lap number), in blocks of lap numbers per car, so
a window group never holds more than one block of one car's laps, however long the race
(see :mod:`pitwall.operators.running`).  Everything else is a single map-side-combined
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import (any_flag, decimal_sum, finite, half_up, half_up_mean, half_up_ratio,
                               instant, rounded_min, rounded_stddev)
from pitwall.operators.asof import asof_join
from pitwall.operators.percentiles import exact_percentiles
from pitwall.operators.pick import pick_first
from pitwall.operators.ranking import top_k_per_group
from pitwall.operators.running import DEFAULT_BLOCK, previous_row, running_sum

T = "lap_time_seconds"
CAR = ["session_key", "driver_number"]
SEASONS = (2023, 2024, 2025)


def session_driver_pace(race_laps: DataFrame) -> DataFrame:
    """Laps, mean, best and spread of lap time per car and race session."""
    return race_laps.groupBy(*CAR).agg(
        F.min("driver_name").alias("driver_name"),
        F.min("team_name").alias("team_name"),
        F.count(F.lit(1)).alias("laps"),
        half_up_mean(T).alias("avg_lap_time_sec"),
        rounded_min(T).alias("best_lap_time_sec"),
        rounded_stddev(T).alias("lap_time_stddev"),
        F.sum("is_pit_lap").cast("bigint").alias("pit_out_laps"),
    )


def theoretical_best_lap(silver_laps: DataFrame) -> DataFrame:
    """Best lap from the best three sectors against the best lap driven, per car and session."""
    agg = silver_laps.groupBy(*CAR).agg(
        F.min("duration_sector_1").alias("s1"), F.min("duration_sector_2").alias("s2"),
        F.min("duration_sector_3").alias("s3"), F.min(T).alias("best"))
    theo = F.col("s1") + F.col("s2") + F.col("s3")
    return agg.select(
        *CAR,
        half_up("s1").alias("best_sector_1"), half_up("s2").alias("best_sector_2"),
        half_up("s3").alias("best_sector_3"), half_up(theo).alias("theoretical_best_sec"),
        half_up("best").alias("best_lap_sec"), half_up(F.col("best") - theo).alias("potential_gain_sec"),
    )


def fastest_lap_per_session(race_laps: DataFrame) -> DataFrame:
    """The fastest lap of every race session; ties to the smallest car, then lap (NULL last)."""
    carry = ["driver_number", "driver_name", "team_name", "lap_number", T, "circuit", "year"]
    return pick_first(race_laps, ["session_key"], [T, "driver_number", "lap_number"], carry=carry)


def _car_means(race_laps: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: lap count and exact decimal mean of lap time."""
    return race_laps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_laps"),
        (decimal_sum(T) / F.count(finite(T)).cast("decimal(20,0)")).alias("_mean"),
    )


def session_pace_ranking(race_laps: DataFrame) -> DataFrame:
    """Cars of each race session ranked by exact mean lap time (ties share a rank)."""
    means = _car_means(race_laps, CAR)
    w = Window.partitionBy("session_key").orderBy("_mean")
    best = F.min("_mean").over(Window.partitionBy("session_key"))
    return means.select(
        *CAR,
        F.rank().over(w).cast("int").alias("pace_rank"),
        F.round("_mean", 3).cast("double").alias("avg_lap_time_sec"),
        F.round(F.col("_mean") - best, 3).cast("double").alias("gap_to_leader_sec"),
    )


def teammate_head_to_head(race_laps: DataFrame) -> DataFrame:
    """Each pair of team-mates' cars in a race session: lap counts and mean-pace delta.

    A team fields a handful of cars per session (car numbers are 1-99), so the pairs
    of a (session, team) group are bounded.
    """
    cars = _car_means(race_laps.filter(F.col("team_name").isNotNull()), ["session_key", "team_name", "driver_number"])
    a, b = cars.alias("a"), cars.alias("b")
    pairs = a.join(b, (F.col("a.session_key") == F.col("b.session_key"))
                   & (F.col("a.team_name") == F.col("b.team_name"))
                   & (F.col("a.driver_number") < F.col("b.driver_number")))
    return pairs.select(
        F.col("a.session_key").alias("session_key"), F.col("a.team_name").alias("team_name"),
        F.col("a.driver_number").alias("driver_a"), F.col("b.driver_number").alias("driver_b"),
        F.col("a._laps").alias("laps_a"), F.col("b._laps").alias("laps_b"),
        F.round(F.col("a._mean") - F.col("b._mean"), 3).cast("double").alias("delta_sec"),
    )


def lap_time_percentiles(race_laps: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th percentile lap time per race session."""
    out = exact_percentiles(race_laps, ["session_key"], T, [0.1, 0.5, 0.9], ["p10", "p50", "p90"])
    return out.withColumnRenamed("n", "laps")


def approx_lap_time_quantiles(race_laps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile per race session (mergeable sketch;
    rank error about 1/accuracy of the laps)."""
    q = F.percentile_approx(T, [0.1, 0.5, 0.9], accuracy)
    agg = race_laps.groupBy("session_key").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
    return agg.select("session_key", "laps", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def _per_lap(race_laps: DataFrame) -> DataFrame:
    return race_laps.filter(F.col("lap_number").isNotNull())


def lap_deltas(race_laps: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Lap-to-lap change of lap time for every race lap with a lap number (repeats kept).

    The previous lap is the largest lap number strictly below this one, and its time is
    the smallest time recorded for that lap number.  The search runs in blocks of
    ``block`` lap numbers per car (see :mod:`pitwall.operators.running`), so one car's
    endurance race does not land in one task.
    """
    laps = _per_lap(race_laps)
    with_min = laps.withColumn("_min", F.min(T).over(Window.partitionBy(*CAR, "lap_number")))
    previous = previous_row(with_min.select(*CAR, "lap_number", T, "_min"), CAR, "lap_number", ["_min"],
                            prefix="prev_", block=block)
    return previous.select(*CAR, "lap_number", T, F.col("prev_lap_number"),
                           F.col("prev__min").alias("prev_lap_time")
                           ).withColumn("delta_sec", F.col(T) - F.col("prev_lap_time"))


def _stints(race_laps: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per (session, car, lap number): row count, exact and double sums of lap time, and
    the stint (1 + pit-out lap numbers above 1 up to this lap)."""
    per_number = _per_lap(race_laps).groupBy(*CAR, "lap_number").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(finite(T)).alias("_n"),
        decimal_sum(T).alias("_sum"),
        F.sum(T).alias("_fsum"),
        any_flag((F.col("is_pit_lap") == 1) & (F.col("lap_number") > 1)).alias("_out"),
    )
    staged = running_sum(per_number, CAR, "lap_number", {"_outs": "_out"}, block=block)
    return staged.withColumn("stint", (F.lit(1) + F.col("_outs")).cast("int")).drop("_outs")


def tyre_degradation(race_laps: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per stint of a car's race: the least-squares slope of lap time over lap number
    (seconds lost per lap), over every lap row of the stint; NULL below two lap numbers.

    The slope needs only sums (n, sum x, sum y, sum xy, sum x^2), so it is computed from
    the per-lap table without revisiting the laps.
    """
    x = F.col("lap_number").cast("double")
    stints = _stints(race_laps, block).groupBy(*CAR, "stint").agg(
        F.count(F.lit(1)).alias("laps"),
        F.sum("_rows").alias("_n"),
        F.sum(x * F.col("_rows")).alias("_sx"),
        F.sum("_fsum").alias("_sy"),
        F.sum(x * F.col("_fsum")).alias("_sxy"),
        F.sum(x * x * F.col("_rows")).alias("_sxx"),
    )
    denom = F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when(denom > 0, (F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / denom)
    return stints.select(*CAR, "stint", "laps", slope.alias("degradation_sec_per_lap"))


def stint_summary(race_laps: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Stints between pit stops per car and race: first and last lap, laps, mean pace."""
    staged = _stints(race_laps, block)
    return staged.groupBy(*CAR, "stint").agg(
        F.min("lap_number").alias("first_lap"),
        F.max("lap_number").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        half_up_ratio(F.sum("_sum"), F.sum("_n"), 3).alias("avg_lap_time_sec"),
    )


def _weather_sums(weather: DataFrame) -> DataFrame:
    """Per session: exact sums and counts of air and track temperature, rain flag."""
    return weather.groupBy("session_key").agg(
        decimal_sum("air_temperature").alias("_air"), F.count(finite("air_temperature")).alias("_air_n"),
        decimal_sum("track_temperature").alias("_trk"), F.count(finite("track_temperature")).alias("_trk_n"),
        any_flag(F.col("rainfall") == 1).alias("_rain"),
    )


def circuit_year_stats(race_laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Pace and weather per (circuit, year), pooling every race session there."""
    laps = race_laps.filter(F.col("circuit").isNotNull())
    pace = laps.groupBy("circuit", "year").agg(
        F.count_distinct("session_key").alias("races"),
        F.count(F.lit(1)).alias("total_laps"),
        half_up_mean(T).alias("avg_lap_time_sec"),
        rounded_min(T).alias("fastest_lap_sec"),
        rounded_stddev(T).alias("lap_time_spread"),
        F.count_distinct("driver_name").alias("drivers_count"),
    )
    sessions = laps.select("circuit", "year", "session_key").distinct()
    per_cy = sessions.join(_weather_sums(weather), on="session_key").groupBy("circuit", "year").agg(
        half_up_ratio(F.sum("_air"), F.sum("_air_n"), 1).alias("avg_air_temp"),
        half_up_ratio(F.sum("_trk"), F.sum("_trk_n"), 1).alias("avg_track_temp"),
        F.max("_rain").alias("had_rain"),
    )
    p, w = pace.alias("p"), per_cy.alias("w")
    joined = p.join(w, (F.col("p.circuit") == F.col("w.circuit")) & F.col("p.year").eqNullSafe(F.col("w.year")), "left")
    return joined.select("p.*", "w.avg_air_temp", "w.avg_track_temp", "w.had_rain")


def driver_year_stats(race_laps: DataFrame) -> DataFrame:
    """Season race pace per (driver_name, year) across every team driven for."""
    return race_laps.groupBy("driver_name", "year").agg(
        F.count_distinct("team_name").alias("teams"),
        F.count_distinct("session_key").alias("races"),
        F.count("lap_number").alias("total_laps"),
        half_up_mean(T).alias("avg_lap_time_sec"),
        rounded_min(T).alias("best_lap_time_sec"),
        rounded_stddev(T).alias("lap_time_stddev"),
    )


def season_summary(race_laps: DataFrame) -> DataFrame:
    """Races, drivers, teams, laps and mean pace per season."""
    return race_laps.groupBy("year").agg(
        F.count_distinct("session_key").alias("races"),
        F.count_distinct("driver_name").alias("drivers"),
        F.count_distinct("team_name").alias("teams"),
        F.count(F.lit(1)).alias("laps"),
        half_up_mean(T).alias("avg_lap_time_sec"),
    )


def meeting_schedule(sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """One line per race weekend of the sessions feed: name, span, sessions and races."""
    per_meeting = sessions.groupBy("meeting_key").agg(
        F.min(instant("date_start")).alias("first_start"),
        F.max(instant("date_end")).alias("last_end"),
        F.count_distinct("session_key").alias("sessions"),
        F.count_distinct(F.when(F.col("session_type") == "Race", F.col("session_key"))).alias("races"),
    )
    names = meetings.groupBy("meeting_key").agg(F.min("meeting_name").alias("meeting_name"))
    return per_meeting.join(names, on="meeting_key", how="left").select(
        "meeting_key", "meeting_name", "first_start", "last_end", "sessions", "races")


def circuit_records(race_laps: DataFrame) -> DataFrame:
    """The fastest race lap at each circuit, its holder, and how many cars share it."""
    laps = race_laps.filter(F.col("circuit").isNotNull())
    record = pick_first(laps, ["circuit"], [T, "year", "session_key", "driver_number", "lap_number"],
                        carry=[T, "driver_name", "team_name", "year", "session_key", "lap_number"])
    record = record.withColumnRenamed(T, "record_lap_sec")
    at_record = laps.join(record.select("circuit", "record_lap_sec"),
                          (laps["circuit"] == record["circuit"]) & (laps[T] == record["record_lap_sec"]), "left_semi")
    holders = at_record.groupBy("circuit").agg(F.count_distinct("session_key", "driver_number").alias("holders"))
    return record.join(holders, on="circuit").select(
        "circuit", "record_lap_sec", "driver_name", "team_name", "year", "session_key", "lap_number", "holders")


def pit_stop_leaderboard(stops_with_team: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fastest pit stops of each season (a repeated stop may take two places)."""
    stops = stops_with_team.filter(F.col("pit_duration").isNotNull() & F.col("year").isNotNull())
    order = [F.col("pit_duration"), F.col("session_key"), F.col("driver_number"),
             F.col("lap_number").asc_nulls_last(), F.col("date").asc_nulls_last(),
             F.col("team_name").asc_nulls_last()]
    top = top_k_per_group(stops, ["year"], order, k)
    return top.select("year", "position", "pit_duration", "team_name", "session_key", "driver_number", "lap_number")


def team_season_pivot(race_laps: DataFrame, seasons: tuple[int, ...] = SEASONS) -> DataFrame:
    """Team mean race pace side by side for ``seasons``, one column per season."""
    laps = race_laps.filter(F.col("year").isin(list(seasons)))
    pivoted = laps.groupBy("team_name").pivot("year", list(seasons)).agg(half_up_mean(T))
    return pivoted.select("team_name", *[F.col(str(y)).alias(f"pace_{y}") for y in seasons])


def team_driver_rollup(race_laps: DataFrame) -> DataFrame:
    """Laps and mean pace per (team, driver), per team, and overall, in one result."""
    agg = race_laps.rollup("team_name", "driver_name").agg(
        F.count(F.lit(1)).alias("laps"), half_up_mean(T).alias("avg_lap_time_sec"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "driver").when(F.col("_gid") == 1, "team").otherwise("all")
    return agg.select(level.alias("level"), "team_name", "driver_name", "laps", "avg_lap_time_sec")


def rain_pace_comparison(race_laps: DataFrame, session_weather_df: DataFrame) -> DataFrame:
    """Mean race pace in wet and dry race sessions per circuit, and the difference."""
    laps = race_laps.filter(F.col("circuit").isNotNull()).join(
        session_weather_df.select("session_key", "had_rain"), on="session_key")
    wet = F.col("had_rain") == 1
    agg = laps.groupBy("circuit").agg(
        F.count_distinct(F.when(~wet, F.col("session_key"))).alias("dry_sessions"),
        F.count_distinct(F.when(wet, F.col("session_key"))).alias("wet_sessions"),
        decimal_sum(F.when(~wet, F.col(T))).alias("_ds"), F.count(F.when(~wet, finite(T))).alias("_dn"),
        decimal_sum(F.when(wet, F.col(T))).alias("_ws"), F.count(F.when(wet, finite(T))).alias("_wn"),
    )
    dry_mean = F.when(F.col("_dn") > 0, F.col("_ds") / F.col("_dn").cast("decimal(20,0)"))
    wet_mean = F.when(F.col("_wn") > 0, F.col("_ws") / F.col("_wn").cast("decimal(20,0)"))
    return agg.select(
        "circuit", "dry_sessions", "wet_sessions",
        half_up_ratio("_ds", "_dn", 3).alias("dry_avg_lap_sec"),
        half_up_ratio("_ws", "_wn", 3).alias("wet_avg_lap_sec"),
        F.round(wet_mean - dry_mean, 3).cast("double").alias("wet_minus_dry"),
    )


def speed_trap_stats(silver_laps: DataFrame) -> DataFrame:
    """Top and mean speeds at the intermediates and the speed trap per car and session."""
    return silver_laps.groupBy(*CAR).agg(
        F.max("i1_speed").alias("max_i1_speed"), F.max("i2_speed").alias("max_i2_speed"),
        F.max("st_speed").alias("max_st_speed"), half_up_mean("st_speed", 1).alias("avg_st_speed"),
        F.count("st_speed").alias("laps_with_trap"),
    )


def mini_sector_status_counts(laps: DataFrame) -> DataFrame:
    """Mini-sector status codes counted per car, session and sector (NULL codes kept)."""
    sectors = F.array(*[F.struct(F.lit(i).alias("sector"), F.col(f"segments_sector_{i}").alias("codes"))
                        for i in (1, 2, 3)])
    per_sector = laps.select(*CAR, F.inline(sectors))
    codes = per_sector.select(*CAR, "sector", F.explode("codes").alias("status"))
    return codes.groupBy(*CAR, "sector", "status").agg(F.count(F.lit(1)).alias("segments"))


def lap_time_histogram(race_laps: DataFrame) -> DataFrame:
    """Race laps per circuit in one-second bins of lap time."""
    laps = race_laps.filter(F.col("circuit").isNotNull())
    return laps.groupBy("circuit", F.floor(T).cast("bigint").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("laps"))


def lap_weather_asof(race_silver_laps: DataFrame, weather: DataFrame, bucket_seconds: int = 3600,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Every race lap with a start time, with the latest weather reading at or before it.

    The lap columns in ``keep`` follow the others.
    """
    laps = race_silver_laps.filter(F.col("date_start").isNotNull()).select(
        *CAR, "lap_number", instant("date_start").alias("lap_start"), T, *keep)
    readings = weather.select("session_key", instant("date").alias("reading_time"),
                              "air_temperature", "track_temperature", "rainfall")
    joined = asof_join(laps, readings, ["session_key"], "lap_start", "reading_time",
                       ["air_temperature", "track_temperature", "rainfall"], bucket_seconds=bucket_seconds)
    return joined.select(*CAR, "lap_number", "lap_start", T, "reading_time", "air_temperature",
                         "track_temperature", "rainfall", *keep)


def sector_leaders(race_laps: DataFrame) -> DataFrame:
    """Per race session and sector: the car with the fastest sector time and its margin
    over the next fastest car (NULL when only one car has a time).  Ties go to the
    smaller car number.  A session has at most 99 cars, so each ranking is bounded."""
    sectors = F.array(*[F.struct(F.lit(i).alias("sector"), F.col(f"duration_sector_{i}").alias("t"))
                        for i in (1, 2, 3)])
    per_car = (race_laps.select("session_key", "driver_number", "driver_name", F.inline(sectors))
               .filter(F.col("t").isNotNull())
               .groupBy("session_key", "sector", "driver_number")
               .agg(F.min("t").alias("best_sector_sec"), F.min("driver_name").alias("driver_name")))
    w = Window.partitionBy("session_key", "sector").orderBy("best_sector_sec", "driver_number")
    ranked = per_car.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= 2)
    second = ranked.filter(F.col("_rank") == 2).select("session_key", "sector", F.col("best_sector_sec").alias("_next"))
    return (ranked.filter(F.col("_rank") == 1).join(second, on=["session_key", "sector"], how="left")
            .select("session_key", F.col("sector").cast("int").alias("sector"), "driver_number", "driver_name",
                    "best_sector_sec", (F.col("_next") - F.col("best_sector_sec")).alias("margin_sec")))


def race_gap_chart(race_laps: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per race session, lap number and car: cumulative time over the car's valid laps up
    to that lap, the gap to the smallest cumulative time at that lap, and the position.

    A lap number recorded more than once counts with its smallest time.  A car missing a
    valid lap has no row for it, and its later cumulative times omit that lap.  Times are
    summed exactly (as decimals), so equal totals tie exactly and break by car number.
    """
    per_lap = _per_lap(race_laps).groupBy(*CAR, "lap_number").agg(F.min(T).alias("_t"))
    cumulative = running_sum(per_lap, CAR, "lap_number", {"_cum": F.col("_t").cast("decimal(18,6)")}, block=block)
    at_lap = Window.partitionBy("session_key", "lap_number")
    order = Window.partitionBy("session_key", "lap_number").orderBy("_cum", "driver_number")
    return cumulative.select(
        "session_key", "lap_number", "driver_number", F.col("_cum").cast("double").alias("cumulative_sec"),
        (F.col("_cum") - F.min("_cum").over(at_lap)).cast("double").alias("gap_to_leader_sec"),
        F.row_number().over(order).cast("int").alias("position"))


def position_changes(race_laps: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per race lap, the cars whose running position (from :func:`race_gap_chart`)
    differs from their position at their previous lap: the previous lap number and
    position, the new position and the places gained (negative when places were lost).
    A car's first lap, and laps where its position holds, have no row."""
    chart = race_gap_chart(race_laps, block).select(*CAR, "lap_number", "position")
    previous = previous_row(chart, CAR, "lap_number", ["position"], prefix="prev_", block=block)
    changed = previous.filter(F.col("prev_position").isNotNull() & (F.col("prev_position") != F.col("position")))
    return changed.select("session_key", "lap_number", "driver_number", "prev_lap_number", "prev_position",
                          "position", (F.col("prev_position") - F.col("position")).alias("places_gained"))


def neutralised_laps(race_laps: DataFrame, slow_factor: float = 1.1) -> DataFrame:
    """Per race session and lap number: the cars with a time at that lap, the field's
    exact median time there, the session's exact median lap time, their ratio, and
    whether the lap ran neutralised (safety car, virtual safety car, red-flag restart):
    a field median at least ``slow_factor`` times the session median.

    Medians are robust to the few cars on an in- or out-lap at any lap.  Lap 1 is never
    flagged, since a standing start makes it slow by nature.  Both medians run over
    (value, frequency) pairs, so neither grows with the laps of one session.
    """
    laps = _per_lap(race_laps)
    per_lap = laps.groupBy("session_key", "lap_number").agg(F.count_distinct("driver_number").alias("cars"))
    lap_medians = exact_percentiles(laps, ["session_key", "lap_number"], T, [0.5], ["field_median_sec"]).drop("n")
    session_medians = exact_percentiles(laps, ["session_key"], T, [0.5], ["session_median_sec"]).drop("n")
    ratio = F.col("field_median_sec") / F.col("session_median_sec")
    return (per_lap.join(lap_medians, on=["session_key", "lap_number"]).join(session_medians, on="session_key")
            .select("session_key", "lap_number", "cars", "field_median_sec", "session_median_sec",
                    ratio.alias("pace_ratio"),
                    ((F.col("lap_number") > 1) & (ratio >= F.lit(slow_factor))).alias("neutralised")))


def pit_stop_time_loss(pit_stops: DataFrame, race_laps: DataFrame) -> DataFrame:
    """Time lost to each pit stop of a race: in-lap plus out-lap against twice the car's
    median race lap.

    The in-lap is the stop's lap number, the out-lap the next one (smallest time when a
    lap number repeats).  The median is exact, over the car's race laps with repeats.
    Stops without a lap number, or of cars without race laps, are left out.
    """
    laps = _per_lap(race_laps)
    per_lap = laps.groupBy(*CAR, "lap_number").agg(F.min(T).alias("_t"))
    medians = exact_percentiles(laps, CAR, T, [0.5], ["car_median_lap_sec"]).drop("n")
    stops = (pit_stops.filter(F.col("lap_number").isNotNull())
             .select(*CAR, F.col("lap_number").cast("int").alias("lap_number"), "pit_duration")
             .join(medians, on=CAR))
    in_lap = per_lap.select(*CAR, "lap_number", F.col("_t").alias("in_lap_sec"))
    out_lap = per_lap.select(*CAR, (F.col("lap_number") - 1).alias("lap_number"), F.col("_t").alias("out_lap_sec"))
    joined = (stops.join(in_lap, on=[*CAR, "lap_number"], how="left")
              .join(out_lap, on=[*CAR, "lap_number"], how="left"))
    loss = F.col("in_lap_sec") + F.col("out_lap_sec") - 2 * F.col("car_median_lap_sec")
    return joined.select(*CAR, "lap_number", "pit_duration", "in_lap_sec", "out_lap_sec", "car_median_lap_sec",
                         loss.alias("time_loss_sec"))
