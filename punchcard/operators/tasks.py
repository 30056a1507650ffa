"""Tasks of bounded size for steps that keep a large share of their rows in memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

TASK_ROWS = 500_000


def spread(df: DataFrame, rows: int, *keys: str | Column) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` so that a task gets about ``TASK_ROWS`` of them.

    Spark sizes tasks by their compressed bytes, which for short rows that
    repeat much take many times that in sorts and hash tables. A table that
    gives every core less than that is left as it is.
    """
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df
