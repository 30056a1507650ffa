"""Streaming jobs over the clean ledger and the change feed.

Member balances: every micro-batch appends its rows to a stored row table and
recomputes the balance of the members it touched from their stored history
(a new row can change a member's top-up, and with it the balance). Change
feed: every micro-batch merges its change records into the stored raw ledger,
writing a new version of the table named after the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard import schema as S
from punchcard.functions import columns as C
from punchcard.operators import changes, features
from punchcard.streaming import common

BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("member", T.StringType()),
        T.StructField("balance", S.SUM_MONEY),
        T.StructField("rows", T.LongType()),
    ]
)


def member_balance_stream(
    spark: SparkSession, source: str, out: str | None = None, files_per_batch: int | None = None
) -> str:
    """Keep each member's voucher balance current as clean-ledger rows arrive."""
    out = common.job_folder(spark, "member-balance", out)
    rows = common.stream_source(spark, source, S.CLEAN_SCHEMA, files_per_batch).dropDuplicates(["seq"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Each seq comes once, by the stream's own state. The batch is read back: using it again would repeat that step.
        common.write_batch(batch.select(*S.CLEAN_COLUMNS), f"{out}/rows", batch_id)
        stored = common.read_batches(spark, f"{out}/rows", S.CLEAN_SCHEMA).filter(
            F.col("batch_id") <= batch_id
        )
        touched = stored.filter(F.col("batch_id") == batch_id).select("member").distinct()
        history = stored.join(touched.hint("shuffle_hash"), "member", "left_semi").drop("batch_id")
        common.write_batch(current_balances(history), f"{out}/balances", batch_id)

    common.run_to_completion(rows.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")
    return out


def current_balances(history: DataFrame) -> DataFrame:
    """Balance after each member's last remaining row, and the number of remaining rows."""
    rows = features.member_balances(history)
    return rows.groupBy("member").agg(
        F.max_by("voucher_cumsum", F.struct(*C.MEMBER_ORDER)).cast(S.SUM_MONEY).alias("balance"),
        F.count(F.lit(1)).alias("rows"),
    )


def member_balances(spark: SparkSession, out: str) -> DataFrame:
    """The latest balance written for every member."""
    batches = common.read_batches(spark, f"{out}/balances", BALANCE_SCHEMA)
    return common.latest_per_key(batches, ["member"])


STORE_SCHEMA = T.StructType(
    S.RAW_SCHEMA.fields
    + [
        T.StructField("change_at", T.TimestampNTZType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)


def merge_changes_stream(
    spark: SparkSession,
    raw_path: str,
    changes_source: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> str:
    """Apply change records to the stored raw ledger as they arrive.

    The stored ledger keeps, per seq, the (loaded_at, change_id) of the change
    that produced it and a tombstone for deletes, so a change that arrives
    after a later one for the same seq never overrides it. Batch ``n`` writes
    version ``n`` from version ``n - 1``; a retried batch rewrites the same
    version, so no change is applied twice.
    """
    out = common.job_folder(spark, "merge-changes", out)
    feed = common.stream_source(spark, changes_source, S.CHANGES_SCHEMA, files_per_batch)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        previous = _version_before(spark, out, batch_id)
        base = previous if previous is not None else _initial_store(spark, raw_path)
        common.write_batch(apply_to_store(base, batch), f"{out}/versions", batch_id)

    common.run_to_completion(feed.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")
    return out


def apply_to_store(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Newest entry per seq among the stored rows and the batch's change records."""
    incoming = changes.distinct_changes(batch).select(
        *S.RAW_COLUMNS,
        F.col("loaded_at").alias("change_at"),
        "change_id",
        (F.col("op") == "delete").alias("deleted"),
    )
    both = store.select(*STORE_SCHEMA.fieldNames()).unionByName(incoming)
    version = F.struct(
        F.col("change_at").isNotNull().alias("is_change"),
        F.col("change_at"),
        F.col("change_id"),
        F.struct(*[c for c in STORE_SCHEMA.fieldNames() if c not in ("change_at", "change_id")]).alias("row"),
    )
    newest = both.groupBy("seq").agg(F.max(version).alias("v"))
    return newest.select(
        "seq",
        *[F.col(f"v.row.{c}").alias(c) for c in S.RAW_COLUMNS if c != "seq"],
        F.col("v.change_at").alias("change_at"),
        F.col("v.change_id").alias("change_id"),
        F.col("v.row.deleted").alias("deleted"),
    ).select(*STORE_SCHEMA.fieldNames())


def stored_ledger(spark: SparkSession, out: str, raw_path: str) -> DataFrame:
    """The raw ledger as of the latest committed batch, without deleted rows."""
    latest = _latest_version(spark, out)
    store = latest if latest is not None else _initial_store(spark, raw_path)
    return store.filter(~F.col("deleted")).select(*S.RAW_COLUMNS)


def _initial_store(spark: SparkSession, raw_path: str) -> DataFrame:
    from punchcard.sources import read_raw

    return read_raw(spark, raw_path).select(
        *S.RAW_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("change_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(False).alias("deleted"),
    )


def _versions(spark: SparkSession, out: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{out}/versions")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("batch_id=") and fs.exists(done):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _version_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    earlier = [v for v in _versions(spark, out) if v < batch_id]
    if not earlier:
        return None
    return spark.read.schema(STORE_SCHEMA).parquet(common.batch_folder(f"{out}/versions", earlier[-1]))


def _latest_version(spark: SparkSession, out: str) -> DataFrame | None:
    ids = _versions(spark, out)
    if not ids:
        return None
    return spark.read.schema(STORE_SCHEMA).parquet(common.batch_folder(f"{out}/versions", ids[-1]))


# Reference SQL (DuckDB dialect) over the view ledger_clean: balances once every row has arrived.
STREAMING_MEMBER_BALANCE_SQL = """
WITH kept AS (
  SELECT * FROM ledger_clean c
  WHERE c.trx_type <> 'Redemption' OR EXISTS (
    SELECT 1 FROM ledger_clean p WHERE p.member = c.member AND p.date = c.date AND p.trx_type = 'Purchase')
),
running AS (
  SELECT member, SUM(CASE WHEN device = 'Loyalty Voucher' THEN value ELSE 0 END)
           OVER (PARTITION BY member ORDER BY date, trx_type, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r,
         CASE WHEN device = 'Loyalty Voucher' THEN value ELSE 0 END AS a
  FROM kept
)
SELECT member, CAST(SUM(a) - LEAST(0, MIN(r)) AS DECIMAL(38,2)) AS balance, COUNT(*) AS rows
FROM running GROUP BY member
"""
