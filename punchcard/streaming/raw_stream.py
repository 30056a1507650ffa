"""Streaming ingest of the raw export and streaming daily totals.

Both read the raw ledger as a stream of Parquet files and drop re-delivered
rows with Spark's streaming de-duplication on ``seq``, whose state lives in
the checkpoint and is restored on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard import schema as S
from punchcard.operators import cleaning
from punchcard.streaming import common

QUARANTINE_SCHEMA = T.StructType(S.RAW_SCHEMA.fields + [T.StructField("reason", T.StringType())])
LATENESS_DAYS = 7


def ingest_raw(
    spark: SparkSession, source: str, out: str | None = None, files_per_batch: int | None = None
) -> str:
    """Validate raw rows as they arrive; valid rows to ``out/valid``, the rest to ``out/quarantine``.

    Late rows are kept however late. Returns the output folder.
    """
    out = common.job_folder(spark, "raw-ingest", out)
    rows = common.stream_source(spark, source, S.RAW_SCHEMA, files_per_batch).dropDuplicates(["seq"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = cleaning.validate(batch).persist()
        common.write_batch(checked.filter("valid").select(*S.RAW_COLUMNS), f"{out}/valid", batch_id)
        common.write_batch(
            checked.filter(~F.col("valid")).select(*S.RAW_COLUMNS, "reason"), f"{out}/quarantine", batch_id
        )
        checked.unpersist()

    common.run_to_completion(rows.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")
    return out


def ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    """Valid rows written so far by :func:`ingest_raw`."""
    return common.read_batches(spark, f"{out}/valid", S.RAW_SCHEMA).select(*S.RAW_COLUMNS)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Invalid rows with their reason written so far by :func:`ingest_raw`."""
    return common.read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("trx_type", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("value_sum", S.SUM_MONEY),
        T.StructField("late_dropped", T.LongType()),
        T.StructField("max_loaded_at", T.TimestampNTZType()),
    ]
)


FINAL_SCHEMA = T.StructType([f for f in PARTIAL_SCHEMA.fields if f.name != "max_loaded_at"])


def daily_totals_stream(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    files_per_batch: int | None = None,
    lateness_days: int = LATENESS_DAYS,
) -> str:
    """Daily row counts and value sums per type, accepting rows up to ``lateness_days`` late.

    A valid row counts when it loads before midnight starting ``date +
    lateness_days + 1``; later rows are counted as dropped. Each micro-batch
    writes its partial totals (one row per day and type, bounded by the
    calendar). Once the stream's load time passes a day's limit, the batch also
    writes that day's final totals, which no later batch writes again; see
    :func:`final_days`.
    """
    out = common.job_folder(spark, "daily-totals", out)
    rows = common.stream_source(spark, source, S.RAW_SCHEMA, files_per_batch).dropDuplicates(["seq"])
    valid = cleaning.validate(rows).filter("valid")
    limit = F.to_timestamp(F.date_add("date", lateness_days + 1)).cast("timestamp_ntz")
    counted = F.col("loaded_at") < limit

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("date", "trx_type").agg(
            F.count_if(counted).alias("rows"),
            F.coalesce(F.sum(F.when(counted, F.col("value"))), F.lit(0)).cast(S.SUM_MONEY).alias("value_sum"),
            F.count_if(~counted).alias("late_dropped"),
            F.max("loaded_at").alias("max_loaded_at"),
        )
        common.write_batch(partial, f"{out}/partials", batch_id)
        # A batch that is tried again writes the days it wrote before, not those of other batches.
        written = common.read_batches(spark, f"{out}/final", FINAL_SCHEMA).filter(F.col("batch_id") < batch_id)
        passed = passed_days(spark, out, lateness_days)
        common.write_batch(passed.join(written.select("date").distinct(), "date", "left_anti"), f"{out}/final", batch_id)

    common.run_to_completion(valid.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")
    return out


def daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals per day and type: the sum of every batch's partial totals."""
    partials = common.read_batches(spark, f"{out}/partials", PARTIAL_SCHEMA)
    return (
        partials.groupBy("date", "trx_type")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("value_sum").cast(S.SUM_MONEY).alias("value_sum"),
            F.sum("late_dropped").cast("bigint").alias("late_dropped"),
        )
        .filter(F.col("rows") > 0)
    )


def passed_days(spark: SparkSession, out: str, lateness_days: int) -> DataFrame:
    """Totals of the days whose lateness limit the stream's load time has passed."""
    partials = common.read_batches(spark, f"{out}/partials", PARTIAL_SCHEMA)
    horizon = partials.agg(F.max("max_loaded_at").alias("h")).first()["h"]
    if horizon is None:
        return daily_totals(spark, out).limit(0)
    limit = F.to_timestamp(F.date_add("date", lateness_days + 1)).cast("timestamp_ntz")
    return daily_totals(spark, out).filter(limit <= F.lit(horizon))


def final_days(spark: SparkSession, out: str) -> DataFrame:
    """Final totals, each day written once, by the batch in which its limit had passed."""
    return common.read_batches(spark, f"{out}/final", FINAL_SCHEMA)


# Reference SQL (DuckDB dialect) over the view ledger_raw: what the streams
# hold once every row has arrived.
_VALID_RAW = """
  member IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL AND discount IS NOT NULL
  AND trx_type IN ('Activation', 'Purchase', 'Redemption', 'Return')
  AND device IN ('Payment', 'Loyalty', 'Financial Voucher', 'Loyalty Voucher')"""

STREAMING_RAW_INGEST_SQL = f"SELECT * FROM ledger_raw WHERE {_VALID_RAW}"

STREAMING_DAILY_TOTALS_SQL = f"""
SELECT date, trx_type,
       COUNT(*) FILTER (WHERE loaded_at < CAST(date + INTERVAL 8 DAY AS TIMESTAMP)) AS rows,
       CAST(COALESCE(SUM(value) FILTER (WHERE loaded_at < CAST(date + INTERVAL 8 DAY AS TIMESTAMP)), 0)
            AS DECIMAL(38,2)) AS value_sum,
       COUNT(*) FILTER (WHERE loaded_at >= CAST(date + INTERVAL 8 DAY AS TIMESTAMP)) AS late_dropped
FROM ledger_raw WHERE {_VALID_RAW}
GROUP BY date, trx_type
HAVING COUNT(*) FILTER (WHERE loaded_at < CAST(date + INTERVAL 8 DAY AS TIMESTAMP)) > 0
"""
