"""Seasons redone after a merge of re-fetched laps: as a full rebuild, and all tables or none."""

from __future__ import annotations

from pathlib import Path

import pytest

from pitwall import reports
from pitwall.plans.refresh import REFRESHED_TABLES, rebuild
from pitwall.plans.refresh_sql import REFRESH_AFTER_REFETCH_SQL
from tests.conftest import assert_same_rows

CHANGED = ("bronze_laps", *(name for name in REFRESHED_TABLES if name != "silver_sessions"))


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_report_matches_sql(spark, size, request):
    folder = request.getfixturevalue(size)
    assert_same_rows(reports.refresh_after_refetch(spark, folder), folder, REFRESH_AFTER_REFETCH_SQL)


def rows(spark, namespace, name):
    table = spark.table(f"{namespace}.{name}")
    return sorted(map(str, table.select(sorted(table.columns)).collect()))


def files(spark, table):
    location = next(r.data_type for r in spark.sql(f"DESCRIBE FORMATTED {table}").collect() if r.col_name == "Location")
    return {path.relative_to(location.removeprefix("file:")) for path in Path(location.removeprefix("file:")).rglob("*.parquet")}
