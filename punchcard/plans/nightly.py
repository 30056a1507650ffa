"""The whole ledger job in one run, from change feed to prepared ledger, with a stored log of every step.

Every step writes a table of its own and reads only the one before, so a run
that was stopped is simply started again and ends with the same tables. A step
is logged once its table is complete: the log also shows how far a run came.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.operators import changes, cleaning, codes, features
from punchcard.sources import read_changes, read_declared, read_raw, write_table

LOG_SCHEMA = """
run string, started_at timestamp, step_no int, step string, rows_in bigint, rows_out bigint, members bigint, seconds double
"""
LOG_COLUMNS = ["step_no", "step", "rows_in", "rows_out", "members", "seconds"]


@dataclass(frozen=True)
class LedgerPaths:
    """Where a run finds its inputs and leaves its tables."""

    raw: str
    changes: str
    merged: str
    quarantine: str
    clean: str
    prepared: str
    log: str


def distinct_members(rows: DataFrame) -> int:
    """Number of different members, nulls left out."""
    return rows.select("member").filter("member IS NOT NULL").distinct().count()


def written(df: DataFrame, path: str) -> int:
    """Write ``df`` and return its rows, counted while they are written."""
    seen = Observation()
    write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return seen.get["rows"]


def run_nightly(spark: SparkSession, paths: LedgerPaths, threshold=S.DEFAULT_THRESHOLD) -> str:
    """Merge the feed, quarantine invalid rows, clean and derive features; returns the run's name in the log.

    ``merged`` must be another table than ``raw``, which stays as it is.
    """
    if paths.merged.rstrip("/") == paths.raw.rstrip("/"):
        raise ValueError("the merged ledger needs a table of its own; merge-changes merges in place")
    run, started = uuid.uuid4().hex, dt.datetime.now(dt.UTC)

    def merge() -> tuple[int, DataFrame]:
        rows = written(changes.merge_changes(read_raw(spark, paths.raw), read_changes(spark, paths.changes)), paths.merged)
        return rows, read_raw(spark, paths.merged)

    def validate() -> tuple[int, DataFrame]:
        # One pass over the merged ledger counts the valid rows and writes the others.
        seen = Observation()
        checked = cleaning.validate(read_raw(spark, paths.merged)).observe(seen, F.count(F.when(F.col("valid"), 1)).alias("rows"))
        write_table(checked.filter(~F.col("valid")).drop("valid"), paths.quarantine)
        return seen.get["rows"], cleaning.valid_rows(read_raw(spark, paths.merged))

    def clean() -> tuple[int, DataFrame]:
        rows = written(codes.clean_ledger(cleaning.valid_rows(read_raw(spark, paths.merged))), paths.clean)
        return rows, spark.read.parquet(paths.clean)

    def derive() -> tuple[int, DataFrame]:
        ledger = read_declared(spark, paths.clean, S.CLEAN_SCHEMA, "clean ledger")
        rows = written(features.ledger_features(ledger, threshold), paths.prepared)
        return rows, spark.read.parquet(paths.prepared)

    steps: list[tuple[str, Callable[[], tuple[int, DataFrame]]]] = [
        ("merge", merge), ("validate", validate), ("clean", clean), ("features", derive)
    ]
    rows_in = read_raw(spark, paths.raw).count()
    for number, (name, step) in enumerate(steps, 1):
        begun = time.monotonic()
        rows_out, passed_on = step()
        members = distinct_members(passed_on)
        entry = (run, started, number, name, rows_in, rows_out, members, time.monotonic() - begun)
        spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(paths.log)
        rows_in = rows_out
    return run


def run_log(spark: SparkSession, log: str, run: str | None = None) -> DataFrame:
    """The stored log of all runs, or the steps of one."""
    found = spark.read.schema(LOG_SCHEMA).parquet(log)
    return found if run is None else found.filter(F.col("run") == run).select(*LOG_COLUMNS)
