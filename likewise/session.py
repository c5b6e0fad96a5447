"""Session helpers: a tuned builder, and the shared working folder for lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "likewise", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or get a session with adaptive execution and a UTC clock."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints, streaming progress and intermediate tables live
    here.  On a cluster the setting must be given; only a local session gets
    a private folder when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="likewise-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


_written: set[str] = set()


def write_scratch(df, path: str, partition_by: tuple[str, ...] = ()):
    """Write a working table to a ``scratch_path`` and read it back; ``drop_scratch`` may remove it."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    _written.add(path)
    return df.sparkSession.read.parquet(path)


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Remove a table that ``write_scratch`` wrote in this run, once nothing reads it any more."""
    if path not in _written:
        raise ValueError(f"not written by this run: {path}")
    _written.remove(path)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def cut_lineage(df):
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    The written table survives the loss of the executors that computed it,
    unlike a cached or locally checkpointed result.  Reading it back also
    gives the optimizer the table's real size: a DataFrame checkpoint keeps
    the estimate of the plan it came from, and an iterative job that joins
    its own output multiplies that estimate at every step.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
