"""Podium prediction: which cars finish a race in the top three.

Race results are derived from the race laps: a car's finishing position ranks it by
laps completed (more first), then by total race time (less first).  Features are what
is known before the race starts:

* ``quali_rank`` / ``practice_rank``: rank of the car's best lap among the cars of the
  same meeting's qualifying (practice) sessions;
* ``prior_avg_position``, ``prior_podiums``, ``prior_races``: the driver's results in
  earlier races of the same season;
* ``team_prior_avg_position``: the team's mean position in earlier races of the season.

A logistic regression (Spark ML) is trained on the seasons before ``test_year`` and
scores every race; within a race the three highest probabilities are the predicted
podium.  Every step is a DataFrame aggregation, join or window over one driver's or
one team's races of a season, so no group grows with the number of laps.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import any_flag
from pitwall.functions.metrics import MEASURE_TYPE
from pitwall.plans.silver import RACE
from pitwall.session import ensure_checkpoint_dir

SPRINT = "Sprint"
FEATURES = ("quali_rank", "practice_rank", "prior_avg_position", "prior_podiums", "prior_races",
            "team_prior_avg_position", "field_size")


def race_results(silver_laps: DataFrame, silver_sessions: DataFrame) -> DataFrame:
    """Finishing position of every car of every race session, from its laps."""
    race = silver_laps.filter(F.col("session_type") == RACE)
    per_lap = race.filter(F.col("lap_number").isNotNull()).groupBy("session_key", "driver_number", "lap_number").agg(
        F.min("lap_time_seconds").alias("_t"), F.min("driver_name").alias("driver_name"),
        F.min("team_name").alias("team_name"))
    per_car = per_lap.groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("laps_completed"), F.sum(F.col("_t").cast(MEASURE_TYPE)).cast("double").alias("race_time"),
        F.min("driver_name").alias("driver_name"), F.min("team_name").alias("team_name"))
    order = Window.partitionBy("session_key").orderBy(F.desc("laps_completed"), "race_time", "driver_number")
    starts = silver_sessions.groupBy("session_key").agg(
        F.min("date_start").alias("race_start"), F.min("meeting_key").alias("meeting_key"), F.min("year").alias("year"),
        any_flag(F.col("session_name") == SPRINT).alias("is_sprint"))
    return (per_car.withColumn("position", F.row_number().over(order))
            .withColumn("field_size", F.count(F.lit(1)).over(Window.partitionBy("session_key")))
            .join(starts, on="session_key"))


def meeting_ranks(silver_laps: DataFrame, silver_sessions: DataFrame, sessions: Column) -> DataFrame:
    """Per meeting and car: best lap in the meeting's ``sessions`` (a condition on them) and
    its rank among the meeting's cars (ties to the smaller car number).

    The meeting is that of the session, since laps may lack it."""
    chosen = (silver_sessions.filter(sessions & F.col("meeting_key").isNotNull()).groupBy("session_key")
              .agg(F.min("meeting_key").alias("meeting_key")))
    per_session = silver_laps.groupBy("session_key", "driver_number").agg(
        F.min("lap_time_seconds").alias("best_lap_sec"), F.min("driver_name").alias("driver_name"),
        F.min("team_name").alias("team_name"))
    best = per_session.join(chosen, "session_key").groupBy("meeting_key", "driver_number").agg(
        *(F.min(c).alias(c) for c in ("best_lap_sec", "driver_name", "team_name")))
    w = Window.partitionBy("meeting_key").orderBy("best_lap_sec", "driver_number")
    return best.select("meeting_key", "driver_number", "driver_name", "team_name", "best_lap_sec",
                       F.row_number().over(w).cast("int").alias("grid_position"))


def qualifying_grid(silver_laps: DataFrame, silver_sessions: DataFrame, session_name: str = "Qualifying") -> DataFrame:
    """The grid of a meeting's Grand Prix, or with ``Sprint Qualifying`` that of its sprint."""
    return meeting_ranks(silver_laps, silver_sessions, F.col("session_name") == session_name)


def grid_to_finish(silver_laps: DataFrame, silver_sessions: DataFrame) -> DataFrame:
    """Per race session and car: its grid position, its finishing position and the places
    gained from grid to flag (negative when lost).  Sprints have a grid of their own.  Cars
    that set no qualifying lap have a NULL grid position and gain."""
    results = race_results(silver_laps, silver_sessions)
    grids = [qualifying_grid(silver_laps, silver_sessions, name).select(
        "meeting_key", "driver_number", "grid_position", F.lit(sprint).alias("is_sprint"))
        for name, sprint in (("Qualifying", 0), ("Sprint Qualifying", 1))]
    joined = results.join(grids[0].unionByName(grids[1]), on=["meeting_key", "driver_number", "is_sprint"], how="left")
    return joined.select("session_key", "meeting_key", "year", "driver_number", "driver_name", "team_name",
                         "grid_position", F.col("position").cast("int").alias("finish_position"),
                         (F.col("grid_position") - F.col("position")).cast("int").alias("places_gained"))


def podium_features(silver_laps: DataFrame, silver_sessions: DataFrame) -> DataFrame:
    results = race_results(silver_laps, silver_sessions)
    podium = (F.col("position") <= 3).cast("double")
    # Cars without a driver share no history: it would hold rivals of the same race.
    known = F.col("driver_name").isNotNull()
    ranks = lambda sessions, name: meeting_ranks(silver_laps, silver_sessions, sessions).select(
        "meeting_key", "driver_number", F.col("grid_position").cast("double").alias(name))
    earlier = (Window.partitionBy("driver_name", "year").orderBy("race_start", "session_key")
               .rowsBetween(Window.unboundedPreceding, -1))
    team_races = results.groupBy("team_name", "year", "session_key", "race_start").agg(
        F.avg("position").alias("_team_pos"))
    team_earlier = (Window.partitionBy("team_name", "year").orderBy("race_start", "session_key")
                    .rowsBetween(Window.unboundedPreceding, -1))
    team_form = team_races.select("team_name", "year", "session_key",
                                  F.avg("_team_pos").over(team_earlier).alias("team_prior_avg_position"))
    return (results
            .withColumn("label", podium)
            .withColumn("prior_avg_position", F.when(known, F.avg("position").over(earlier)))
            .withColumn("prior_podiums", F.when(known, F.coalesce(F.sum(podium).over(earlier), F.lit(0.0))))
            .withColumn("prior_races", F.when(known, F.count(F.lit(1)).over(earlier).cast("double")))
            .join(team_form, on=["team_name", "year", "session_key"], how="left")
            .join(ranks(F.col("session_name") == "Qualifying", "quali_rank"), on=["meeting_key", "driver_number"], how="left")
            .join(ranks(F.col("session_type") == "Practice", "practice_rank"), on=["meeting_key", "driver_number"], how="left")
            .withColumn("field_size", F.col("field_size").cast("double")))


def podium_prediction(silver_laps: DataFrame, silver_sessions: DataFrame, test_year: int = 2025) -> DataFrame:
    """Per car and race: podium probability, predicted and actual podium, and whether
    the race belongs to the held-out season."""
    ensure_checkpoint_dir(silver_laps.sparkSession)
    # One row per car and race, reused by the imputer, the fit and the scoring: written
    # once to the shared checkpoint folder instead of being derived from laps three times.
    feats = podium_features(silver_laps, silver_sessions).filter(F.col("year").isNotNull()).checkpoint()
    inputs = list(FEATURES)
    imputed = [f"{c}_filled" for c in inputs]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    train = feats.filter(F.col("year") < test_year)
    imputer, _, regression = pipeline.fit(train).stages
    # The fitted regression refers to the session and cannot be sent to tasks in every session; its formula can.
    odds = F.lit(regression.intercept)
    for name, weight in zip(imputed, regression.coefficients.toArray().tolist()):
        odds += F.lit(weight) * F.col(name)
    scored = imputer.transform(feats).withColumn("podium_probability", 1 / (1 + F.exp(-odds)))
    in_race = Window.partitionBy("session_key").orderBy(F.desc("podium_probability"), "driver_number")
    return scored.select(
        "session_key", "driver_number", "driver_name", "team_name", "year", "position",
        "podium_probability",
        (F.row_number().over(in_race) <= 3).alias("predicted_podium"),
        (F.col("label") == 1.0).alias("actual_podium"),
        (F.col("year") >= test_year).alias("held_out"),
    )
