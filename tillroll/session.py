"""Spark session settings and the shared work folder.

The library never invents storage locations on its own: intermediate
tables, stream checkpoints and ledgers go under the folder the cluster
names in ``spark.checkpoint.dir``, which must be shared by all executors.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: UTC for timestamps, adaptive execution
# for runtime re-planning (partition coalescing, skew-join splitting and
# switching a join to broadcast only after the build side's size is measured).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Checkpoint files of derived tables are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Texts travel to Python in batches. A batch of very many rows is held several times
# over, by Spark and by each Python worker, so its bytes are limited too.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def limit_batches(spark: SparkSession) -> None:
    """Limit the bytes of the session's Arrow batches, unless it has a limit of its own."""
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def build_session(master: str | None = None, app_name: str = "tillroll",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's settings applied.

    On a cluster, leave ``master`` unset and let the launcher decide;
    ``shuffle_partitions`` should be sized so one shuffle partition of the
    largest fact stays within executor memory (about 128-256 MB each).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session does not name one: a machine-local temporary
    folder would be lost with its executor, so no fallback is made up here.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of ``purpose``."""
    return f"{shared_dir(spark)}/tillroll/{purpose}/{uuid.uuid4().hex}"


def source_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder under the shared folder that ``purpose`` keeps for one source, the same in every run."""
    return f"{shared_dir(spark)}/tillroll/{purpose}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df: DataFrame, purpose: str = "derived") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared folder and
    return a DataFrame that reads it back, cutting the lineage.

    Derived tables that feed several later steps (orders, order lines, the
    return history) go through here: later plans stay shallow, a lost
    executor recomputes from these files rather than from the raw facts, and
    the re-read keeps column pruning and filter pushdown (which a checkpoint
    of rows would not, besides computing the plan a second time to write it).
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
