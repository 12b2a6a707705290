"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC time, ANSI casts, adaptive execution
# (runtime partition coalescing, skew-join splitting, broadcast conversion
# from measured sizes).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "revstar") -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    What the caller or ``spark-submit`` has configured stays. Only where
    neither names a master does the session run locally, with few shuffle
    partitions and a driver heap that fits one machine.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.showConsoleProgress", "false")
    configured = SparkConf()
    if master or not configured.contains("spark.master"):
        builder = (builder.master(master or "local[*]").config("spark.ui.enabled", "false")
                   .config("spark.driver.memory", os.environ.get("REVSTAR_DRIVER_MEMORY", "8g")))
        shuffle_partitions = shuffle_partitions or 8
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the settings that change results (time zone, ANSI mode).

    Partition discovery of a day-partitioned table is spread over as many
    tasks as the cluster has cores rather than one task per folder.
    """
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        spark.conf.set(key, SESSION_SETTINGS[key])
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(max(1, spark.sparkContext.defaultParallelism)))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write intermediate tables and cut lineage here, so an executor that
    is lost never takes state with it. The cluster's ``spark.checkpoint.dir``
    wins. Where it is unset, a local session gets a fresh folder; a cluster
    raises, since its executors would not share one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="revstar-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one job's output."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def together(*steps: Callable[[], Any]) -> list[Any]:
    """Run steps that don't need each other at the same time; their results in order.

    While one step's job starts, commits its files or waits for its last task, the
    others use the cores.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(SparkSession.active())(step)) for step in steps]
        return [step.result() for step in running]


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    This cuts lineage: later stages, retries and lost executors read the
    written files instead of computing the rows again. With ``by``, a filter on that
    column reads only the files that it needs.
    """
    path = scratch_path(df.sparkSession, name)
    (df.write.partitionBy(by) if by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
