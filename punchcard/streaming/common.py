"""Shared pieces of the streaming jobs: sources, per-batch tables and run helpers.

Every streaming job writes through ``foreachBatch`` into folders named after
the micro-batch id. A batch that is retried after a failure rewrites its own
folder, and the query checkpoint records which batches committed, so each
input row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard.session import checkpoint_root, scratch_path


def stream_source(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files under ``path`` (a landing folder or one file) as a stream.

    New files are picked up in order of arrival; ``files_per_batch`` bounds a
    micro-batch.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # The file source needs a folder or a pattern: match this one file exactly.
        path = f"{hpath.getParent().toString()}/{{{hpath.getName()}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output into its own folder, replacing a retried attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batch folders under ``root`` with a ``batch_id`` column."""
    with_id = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not _exists(spark, root):
        return spark.createDataFrame([], with_id)
    return spark.read.schema(with_id).parquet(root)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Rows from the most recent batch that wrote each key."""
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return batches.withColumn("_newest", newest).filter(F.col("batch_id") == F.col("_newest")).drop(
        "_newest", "batch_id"
    )


def run_to_completion(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (the stream can be restarted later)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")


def job_folder(spark: SparkSession, name: str, folder: str | None) -> str:
    """Output folder of a streaming job: the given one, or a new one under the checkpoint folder."""
    checkpoint_root(spark)
    return folder.rstrip("/") if folder else scratch_path(spark, name)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
