"""Session helpers: building a session and finding shared working folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "pitchlab",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and skew-join splitting handles hot keys such as one busy team.
    Streaming state lives in RocksDB, so de-duplication state can outgrow
    executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode).
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from the checkpoint setting.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchlab-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def stage(df, job: str, spark: SparkSession | None = None):
    """Write ``df`` as a Parquet table in a new shared folder and read it back.

    Cuts the lineage of a prepared table that several later steps read (for
    example one training set feeding three model fits), so it is computed
    once and lost executors never force the preparation to run again.
    """
    spark = spark or df.sparkSession
    path = run_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs started meanwhile hand at most ``rows`` rows at a time to Python.

    For rows with whole texts: Spark's usual ten thousand of them are held
    several times over, in the executor and in each of its Python workers.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if not 0 < int(before) <= rows:
        spark.conf.set(key, rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)
