"""Operators and reports without a SQL statement, checked against brute force on small
rows built here (odd rows included) or against exact answers."""

from __future__ import annotations

import collections
import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from pitwall import reports
from pitwall.functions.metrics import half_up_ratio
from pitwall.operators.asof import asof_join
from pitwall.operators.pick import pick_first
from pitwall.operators.repeats import REPEATS, marked_repeats
from pitwall.operators.ranking import global_row_number, top_k_per_group
from pitwall.plans import model, quality

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def test_pick_first_puts_null_last_and_is_deterministic(spark):
    df = spark.createDataFrame(
        [(1, None, "x"), (1, "b", "y"), (1, "a", None), (1, "a", "z"), (2, None, None)], "k int, a string, b string")
    got = {tuple(r) for r in pick_first(df, ["k"], ["a", "b"]).collect()}
    assert got == {(1, "a", "z"), (2, None, None)}
    again = {tuple(r) for r in pick_first(df.repartition(3), ["k"], ["a", "b"]).collect()}
    assert again == got


def test_global_row_number_is_dense_and_ordered(spark):
    rows = [(i, float(random.Random(i).randint(0, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v double").repartition(7)
    numbered = global_row_number(df, [F.col("v"), F.col("id")]).orderBy("position").collect()
    assert [r.position for r in numbered] == list(range(1, 501))
    assert [(r.v, r.id) for r in numbered] == sorted((v, i) for i, v in rows)


def test_top_k_per_group_keeps_k_per_group(spark):
    df = spark.createDataFrame([(g, i) for g in range(3) for i in range(20)] + [(None, 5), (None, 1)],
                               "g int, v int")
    top = top_k_per_group(df, ["g"], [F.col("v")], 3).collect()
    per = collections.defaultdict(list)
    for r in top:
        per[r.g].append(r.v)
    assert {k: sorted(v) for k, v in per.items()} == {0: [0, 1, 2], 1: [0, 1, 2], 2: [0, 1, 2], None: [1, 5]}


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(7)
    lefts, rights = [], []
    for key in (1, 2, 3):
        for i in range(200):
            t = T0 + dt.timedelta(seconds=rng.randint(0, 6 * 3600))
            lefts.append((key, i, t))
        for j in range(40 if key != 3 else 0):
            t = T0 + dt.timedelta(seconds=rng.randint(-1800, 4 * 3600))
            rights.append((key, t, float(rng.randint(0, 3)), rng.choice([None, 1, 2])))
    lefts.append((1, 999, None))
    # A left row at the very instant of readings, and a NULL key on both sides.
    lefts += [(2, 998, T0), (None, 997, T0 + dt.timedelta(hours=2)), (None, 996, T0 - dt.timedelta(hours=1))]
    rights += [(None, T0, 5.0, 1)]
    # Two readings at one instant: the smaller value wins, NULL last.
    rights += [(2, T0, None, 9), (2, T0, 1.5, 8), (2, T0, 1.5, None)]
    left = spark.createDataFrame(lefts, "k int, id int, t timestamp")
    right = spark.createDataFrame(rights, "k int, rt timestamp, v double, w int")
    result = {(r.k, r.id): (r.rt, r.v, r.w) for r in
              asof_join(left, right, ["k"], "t", "rt", ["v", "w"], bucket_seconds=900).collect()}
    assert len(result) == len(lefts)

    def key(x):
        return (x[1] is None, x[1] if x[1] is not None else 0, x[2] is None, x[2] if x[2] is not None else 0)

    for k, i, t in lefts:
        if t is None:
            assert result[(k, i)] == (None, None, None)
            continue
        cands = [r for r in rights if r[0] == k and r[1] <= t]
        if not cands:
            assert result[(k, i)] == (None, None, None)
            continue
        latest = max(r[1] for r in cands)
        best = min((r for r in cands if r[1] == latest), key=lambda r: key((r[1], r[2], r[3])))
        assert result[(k, i)] == (best[1], best[2], best[3])


def test_approx_unique_laps_within_five_percent(spark, sf001):
    est = {r.session_key: (r.raw_rows, r.est_unique_laps) for r in reports.approx_unique_laps(spark, sf001).collect()}
    laps = spark.read.parquet(f"{sf001}/bronze_laps.parquet")
    exact = {r.session_key: (r.rows, r.n) for r in laps.groupBy("session_key").agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.when(F.col("lap_number").isNotNull(), F.struct("driver_number", "lap_number"))).alias("n"),
    ).collect()}
    assert est.keys() == exact.keys()
    for k, (rows, n) in exact.items():
        assert est[k][0] == rows
        assert abs(est[k][1] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    race = reports.race_laps(spark, sf001)
    approx = {r.session_key: r for r in reports.approx_lap_time_quantiles(spark, sf001).collect()}
    values = collections.defaultdict(list)
    for r in race.select("session_key", "lap_time_seconds").collect():
        values[r.session_key].append(r.lap_time_seconds)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        row = approx[key]
        assert row.laps == n
        for p, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = int(np.ceil(p * n))
            tol = int(np.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_late_laps_matches_brute_force(spark, tmp_path):
    # Laps made up for the test, landed in arrival order; two arrive late.
    starts = [0, 60, 120, 180, 90, 240, 300, 30, 360]
    rows = [(1, 7, i + 1, (T0 + dt.timedelta(seconds=s)).isoformat() + "+00:00") for i, s in enumerate(starts)]
    rows += [(2, 7, 1, None), (2, 7, 2, (T0 - dt.timedelta(hours=1)).isoformat() + "+00:00")]
    path = str(tmp_path / "laps")
    spark.createDataFrame(rows, "session_key bigint, driver_number bigint, lap_number bigint, date_start string") \
        .coalesce(1).write.parquet(path)
    got = quality.late_laps(spark.read.parquet(path), rows_per_bucket=3).collect()
    assert sorted((r.lap_number, r.lateness_sec) for r in got) == [(5, 90.0), (8, 270.0)]


def _exact_pace(cells):
    """Exact least squares per year and component with numpy (the brute-force answer)."""
    out = {}
    for year in {c[0] for c in cells}:
        mine = [c for c in cells if c[0] == year]
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        for _, circ, drv, _, _ in mine:
            a, b = find(("c", circ)), find(("d", drv))
            if a != b:
                parent[a] = b
        comps = collections.defaultdict(list)
        for c in mine:
            comps[find(("d", c[2]))].append(c)
        for comp in comps.values():
            circuits = sorted({c[1] for c in comp})
            drivers = sorted({c[2] for c in comp})
            X = np.zeros((len(comp), len(circuits) + len(drivers)))
            y = np.zeros(len(comp))
            w = np.zeros(len(comp))
            for i, (_, circ, drv, n, s) in enumerate(comp):
                X[i, circuits.index(circ)] = 1
                X[i, len(circuits) + drivers.index(drv)] = 1
                y[i], w[i] = s / n, np.sqrt(n)
            sol = np.linalg.lstsq(X * w[:, None], y * w, rcond=None)[0]
            b = sol[len(circuits):]
            b = b - b.mean()
            for d, v in zip(drivers, b):
                out[(d, year)] = v
    return out


def test_pace_model_matches_exact_least_squares(spark, sf001):
    race = reports.race_laps(spark, sf001)
    got = {(r.driver_name, r.year): (r.pace_effect_sec, r.laps) for r in model.driver_circuit_pace_model(race).collect()}
    laps = race.filter("driver_name IS NOT NULL AND circuit IS NOT NULL AND year IS NOT NULL")
    cells = [tuple(r) for r in laps.groupBy("year", "circuit", "driver_name").agg(
        F.count("*").alias("n"), F.sum("lap_time_seconds").alias("s")).collect()]
    exact = _exact_pace(cells)
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k][0] - v) < 1e-4, (k, got[k], v)
    assert sum(v[1] for v in got.values()) == laps.count()


def _running_rows(spark):
    """Keys with gaps and repeats in the order column, NULL values and NULL orders."""
    rng = random.Random(7)
    rows = []
    for k in range(4):
        for o in rng.sample(range(0, 90), 50):
            rows.append((k, o, None if rng.random() < 0.15 else rng.randint(-5, 9)))
    rows += [(1, 5, None), (1, 5, 4), (2, 7, 3), (2, 7, 3), (3, None, 8), (None, 4, 1), (None, 9, None)]
    return spark.createDataFrame(rows, "k int, o long, v int")


def test_running_sum_equals_plain_window_at_any_block(spark):
    from pyspark.sql import Window

    from pitwall.operators.running import running_sum
    df = _running_rows(spark)
    upto = Window.partitionBy("k").orderBy("o").rangeBetween(Window.unboundedPreceding, 0)
    want = collections.Counter(tuple(r) for r in df.filter(F.col("o").isNotNull())
                               .select("k", "o", "v", F.sum("v").over(upto).alias("s")).collect())
    for block in (1, 3, 16, 1024):
        got = running_sum(df, ["k"], "o", {"s": "v"}, block=block).select("k", "o", "v", "s")
        assert collections.Counter(tuple(r) for r in got.collect()) == want, block


def test_previous_row_equals_plain_window_at_any_block(spark):
    from pyspark.sql import Window

    from pitwall.operators.running import previous_row
    df = _running_rows(spark)
    before = Window.partitionBy("k").orderBy("o").rangeBetween(Window.unboundedPreceding, -1)
    packed = F.max(F.struct("o", "v")).over(before)
    want = collections.Counter(tuple(r) for r in df.filter(F.col("o").isNotNull()).select(
        "k", "o", "v", packed["o"].alias("prev_o"), packed["v"].alias("prev_v")).collect())
    for block in (1, 2, 16, 1024):
        got = previous_row(df, ["k"], "o", ["v"], block=block).select("k", "o", "v", "prev_o", "prev_v")
        assert collections.Counter(tuple(r) for r in got.collect()) == want, block


def test_row_number_within_equals_a_window_per_group(spark):
    from pyspark.sql import Window

    from pitwall.operators.ranking import row_number_within
    rng = random.Random(3)
    # One group holds most rows, one group key is NULL; points repeat, names break ties.
    rows = [(2024 if rng.random() < 0.8 else rng.choice([2023, 2025, None]), rng.randint(0, 30), f"d{i}")
            for i in range(400)]
    df = spark.createDataFrame(rows, "year int, points int, name string").repartition(5)
    order = [F.desc("points"), F.col("name").asc_nulls_last()]
    got = collections.Counter(tuple(r) for r in row_number_within(df, ["year"], order, "pos").collect())
    w = Window.partitionBy("year").orderBy(*order)
    want = collections.Counter(tuple(r) for r in df.withColumn("pos", F.row_number().over(w)).collect())
    assert got == want


def test_rounds_checkpoint_every_few_frames_and_release_older_ones(spark):
    from pitwall.session import Rounds
    rounds = Rounds(spark, every=2)
    df = spark.range(50).withColumn("v", F.col("id") * 2)
    kept = []
    for step in range(5):
        df = rounds.keep(df.withColumn("v", F.col("v") + 1))
        df.count()
        kept.append(df)
    assert sorted(r.v for r in df.select("v").collect()) == [2 * i + 5 for i in range(50)]
    # After the fourth frame was checkpointed, only it and the fifth stay persisted;
    # the first and third (returned as persisted frames) were released.
    assert len(rounds.held) == 2
    assert all(f.storageLevel.useMemory or f.storageLevel.useDisk for f in rounds.held)
    for released in (kept[0], kept[2]):
        assert not (released.storageLevel.useMemory or released.storageLevel.useDisk)


def test_numbering_keeps_every_row_of_a_table_in_many_partitions(spark):
    n = 1_000_000
    df = spark.range(n).select(F.hash("id").alias("key"), "id", F.repeat(F.lit("x"), 60).alias("wide"))
    numbered = global_row_number(df, [F.col("key"), F.col("id")]).select("position")
    assert tuple(numbered.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()) == (n, n, 1, n)


def test_means_of_summed_sums_are_rounded_once(spark):
    total = F.lit("901234996.0000000").cast("decimal(38,6)")
    assert spark.range(1).select(half_up_ratio(total, F.lit(10_000_000), 3)).first()[0] == 90.123


def test_repeated_rows_are_told_from_the_others(spark):
    nan = float("nan")
    repeated = [(1, nan, [1, None], None), (1, None, None, "a"), (None, 0.0, [], "a"), (None, None, None, None)]
    # Equal but for one value, or for the place of a NULL.
    others = [(1, None, [1, None], None), (1, nan, [None, 1], None), (None, 0.0, None, "a"), (None, 0.0, [], "b")]
    rows = spark.createDataFrame(repeated * 2 + [(None, -0.0, [], "a")] + others, "a long, b double, c array<long>, d string")
    numbers = spark.range(20_000).selectExpr("id as a", "cast(id as double) as b", "array(id) as c", "'x' as d")
    marked = marked_repeats(rows.unionByName(numbers))
    assert marked.columns == [*rows.columns, REPEATS]
    counts = {row[REPEATS]: row["count"] for row in marked.groupBy(REPEATS).count().collect()}
    assert sum(counts.values()) == 20_013 and 9 <= counts[True] < 20
    assert quality.dedupe_laps(rows).count() == 8 and quality.dedupe_laps(quality.dedupe_laps(rows)).count() == 8
    # A bit map of one word marks some rows that are alone; the result is the same.
    assert marked_repeats(numbers.unionByName(rows), bits=64).filter(REPEATS).count() > 100
