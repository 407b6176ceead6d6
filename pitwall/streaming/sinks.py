"""Exactly-once sinks for streaming tables whose rows change.

An aggregate that must count every row however late it arrives cannot use a watermark,
so it runs in update mode: each micro-batch emits the groups it changed.  Each batch is
written to its own folder with overwrite, so a batch replayed after a failure replaces
its own output and never duplicates it.  The current table is what is left when later
updates replace earlier ones.

Every few batches the current table is written as one merged folder.  Readers start from the
newest one, so what they read grows with the table and not with the number of updates.
Folders that a merged one covers are never read again and may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 20


def write_update_batches(path: str, current: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY):
    """A ``foreachBatch`` function writing each batch's updated rows under ``path``.

    ``current`` reduces updates, which have a ``batch_id``, to those that still hold.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{path}/batch-{batch_id:012d}")
        if (batch_id + 1) % merge_every == 0:
            current(read_updates(batch.sparkSession, path)).write.mode("overwrite").parquet(f"{path}/merged-{batch_id:012d}")

    return write


def update_folders(spark: SparkSession, path: str) -> list[str]:
    """The newest merged folder and the batches after it; folders still being written don't count."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted(status.getPath().getName() for status in files.listStatus(root)
                   if files.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")))
    merged = [name for name in names if name.startswith("merged-")][-1:]
    covered = merged[0].removeprefix("merged-") if merged else ""
    return [f"{path}/{name}" for name in names if name.startswith("batch-") and name.removeprefix("batch-") > covered] + [
        f"{path}/{name}" for name in merged]


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """All updates under ``path`` that may still hold, with their ``batch_id``."""
    return spark.read.parquet(*update_folders(spark, path))


def latest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Keeps the latest update of every key."""

    def current(updates: DataFrame) -> DataFrame:
        values = [c for c in updates.columns if c not in keys and c != "batch_id"]
        latest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values]))
        return updates.groupBy(*keys).agg(latest.alias("_l")).select(
            *keys, *[F.col(f"_l.{c}").alias(c) for c in values], "_l.batch_id")

    return current


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current rows of a table written by :func:`write_update_batches` with ``latest_by(*keys)``."""
    return latest_by(*keys)(read_updates(spark, path)).drop("batch_id")


__all__ = ["latest_by", "latest_rows", "read_updates", "update_folders", "write_update_batches"]
