"""Podium prediction: race results are consistent and the held-out season is ranked
better than chance."""

from __future__ import annotations

import collections

from pyspark.sql import Observation
from pyspark.sql import functions as F

from pitwall import reports


def test_podium_prediction_structure_and_held_out_ranking(spark, odd):
    # A session that has observed a write can't send objects to tasks that refer to it.
    spark.range(3).observe(Observation("rows"), F.count(F.lit(1)).alias("n")).collect()
    rows = reports.podium_prediction(spark, odd).collect()
    per_race = collections.defaultdict(list)
    for r in rows:
        per_race[r.session_key].append(r)
        assert 0.0 <= r.podium_probability <= 1.0
    for cars in per_race.values():
        assert sorted(c.position for c in cars) == list(range(1, len(cars) + 1))
        assert sum(c.predicted_podium for c in cars) == min(3, len(cars))
        assert sum(c.actual_podium for c in cars) == min(3, len(cars))
    held = [r for r in rows if r.held_out]
    pos = [r.podium_probability for r in held if r.actual_podium]
    neg = [r.podium_probability for r in held if not r.actual_podium]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.5
