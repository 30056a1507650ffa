"""Parquet readers and writers for the ledger tables.

Readers apply a declared schema after checking that the required columns are
present, so a renamed or missing column stops the job before any work starts.
Column pruning and filter pushdown still reach the Parquet scan because the
schema is applied at the source, not with a later ``select``/``cast``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from punchcard import schema as S


class MissingColumnsError(ValueError):
    """Raised when an input table lacks columns a job needs."""


def require_columns(columns: Iterable[str], required: Iterable[str], table: str) -> None:
    """Fail with one message naming every required column that is absent."""
    present = set(columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking its columns exist."""
    found = spark.read.parquet(path).schema
    require_columns(found.fieldNames(), schema.fieldNames(), table)
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw till export: one row per exported transaction."""
    return read_declared(spark, path, S.RAW_SCHEMA, "ledger_raw")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned, pseudonymised ledger the feature job consumes."""
    return read_declared(spark, path, S.CLEAN_SCHEMA, "ledger_clean")


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The change feed against the raw ledger."""
    return read_declared(spark, path, S.CHANGES_SCHEMA, "ledger_changes")


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Manual corrections against the clean ledger."""
    return read_declared(spark, path, S.CORRECTIONS_SCHEMA, "ledger_corrections")


def load_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All four ledger tables of one folder, keyed by table name."""
    return {
        "ledger_raw": read_raw(spark, table_path(folder, "ledger_raw")),
        "ledger_clean": read_clean(spark, table_path(folder, "ledger_clean")),
        "ledger_changes": read_changes(spark, table_path(folder, "ledger_changes")),
        "ledger_corrections": read_corrections(spark, table_path(folder, "ledger_corrections")),
    }


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier output.

    Earlier output is cleared before the new files are written, and ``_SUCCESS``
    marks a table whose job committed. A run stopped in between leaves a folder
    without that mark; a rerun replaces it wholly, so the output is never
    doubled. Updates of a table from its own rows need a staging table.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose writing job committed."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hadoop_path, "_SUCCESS")))
