"""Shared pieces of the streaming jobs: file sources, idempotent batch sinks, runs.

Progress lives in each query's checkpoint folder, so a restarted query resumes
at the first uncommitted micro-batch. Sinks write each micro-batch into its own
``batch_id=N`` folder with overwrite, so a batch replayed after a failure
replaces its own output instead of doubling it: exactly once end to end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stream_table_file(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """A stream of the Parquet file(s) named ``name`` in ``folder``."""
    folder = folder.rstrip("/")
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{name[:-1]}[{name[-1]}]")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder of ``table``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The batches of a batch-folder table (empty if none yet), or only those ``before`` a batch."""
    try:
        df = spark.read.schema(schema).option("basePath", table).parquet(f"{table}/batch_id=*")
        return (df if before is None else df.where(F.col("batch_id") < before)).drop("batch_id")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def run_to_completion(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
