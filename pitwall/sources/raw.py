"""Reading the raw (bronze) tables and the landed responses.

A *folder* holds one Parquet dataset per table, named ``<table>.parquet``.  A catalog
namespace holds them as tables.  Either way the result is a lazy DataFrame; nothing is
read until an action, so filters and column choices reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitwall.schemas import RESPONSES_SCHEMA, RESPONSES_TABLE


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of ``folder`` with the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(folder, name))


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The landed API responses of ``folder``, read with their declared schema."""
    return spark.read.schema(RESPONSES_SCHEMA).parquet(table_path(folder, RESPONSES_TABLE))


@dataclass(frozen=True)
class RawTables:
    """The six raw tables, as lazy DataFrames."""

    meetings: DataFrame
    sessions: DataFrame
    drivers: DataFrame
    laps: DataFrame
    pit_stops: DataFrame
    weather: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(*(read_table(spark, folder, n) for n in (
            "bronze_meetings", "bronze_sessions", "bronze_drivers",
            "bronze_laps", "bronze_pit_stops", "bronze_weather")))

    @classmethod
    def from_namespace(cls, spark: SparkSession, namespace: str) -> "RawTables":
        return cls(*(spark.table(f"{namespace}.{n}") for n in (
            "bronze_meetings", "bronze_sessions", "bronze_drivers",
            "bronze_laps", "bronze_pit_stops", "bronze_weather")))
