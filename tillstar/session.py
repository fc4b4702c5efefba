"""Session helpers: the shared checkpoint folder, materialisation and sizing."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    Jobs that cut lineage or keep intermediate tables write below this folder,
    so it must be on storage every executor can reach. It is read from the
    session; the library never invents one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/tillstar-{label}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, label: str, source: str) -> str:
    """The folder of a job that goes on where it stopped: the same in every session, one for each ``source``."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_root(spark).rpartition("/")[0]
    return f"{root.rstrip('/')}/tillstar-{label}-{hashlib.md5(source.rstrip('/').encode()).hexdigest()[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, so later passes see the same rows.

    Used where two passes over a frame must agree on values that are only
    fixed once computed (sampled range boundaries, row positions).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str = "stored") -> DataFrame:
    """Like ``materialize``, as a Parquet table: far smaller for many rows, but without their order or partitions."""
    path = scratch_path(df.sparkSession, label)
    df.write.option("parquet.writer.version", "v2").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used as the default number of range buckets."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
