"""Spark session settings the jobs are written for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: instants are compared in UTC, adaptive execution may
# re-plan joins and split skewed partitions (one race can hold a large share of laps).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pitwall",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    folder).  Only a local-mode session without one gets a fresh private folder, so
    that a single-machine run works out of the box; a cluster must name a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="pitwall-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes into :func:`checkpoint_root`."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


class Rounds:
    """The frames of an iterative job, one per round.

    Each frame is persisted; every ``every`` frames one is also checkpointed to the
    shared folder, which cuts the lineage, so a lost executor recomputes at most
    ``every`` rounds.  Frames older than the last checkpoint are then released.
    """

    def __init__(self, spark: SparkSession, every: int = 4):
        if every < 1:
            raise ValueError("every must be at least 1")
        ensure_checkpoint_dir(spark)
        self.every = every
        self.kept = 0
        self.held: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        df = df.persist()
        self.held.append(df)
        self.kept += 1
        if self.kept % self.every:
            return df
        # Eager: computes the persisted frame (from the frames held) and writes it.
        cut = df.checkpoint()
        for old in self.held[:-1]:
            old.unpersist()
        self.held = [df]
        return cut
