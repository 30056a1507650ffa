"""Members' activity over time: spend in rolling periods, shopping spells, and totals at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.functions import columns as C
from punchcard.operators import cleaning

ROLLING_DAYS = 90
# Purchases at most 7 days apart are one spell. Days are whole, so the window ends half a day after that.
SPELL_GAP = "180 hours"

LEVELS = ["month", "trx_type", "device"]
# Sketches of 2**15 registers: a standard error below 0.6%, and exact counts while they hold few members.
SKETCH_SIZE = 15


def member_days(purchases: DataFrame) -> DataFrame:
    """Purchases and spend per member and date, combined before the shuffle: one row per day, however busy."""
    return purchases.groupBy("member", "date").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("value").cast(S.SUM_MONEY).alias("spend")
    )


def rolling_member_spend(clean: DataFrame) -> DataFrame:
    """Purchases and spend of the 90 days up to each purchase date, and of the 90 days before those.

    Members are added up by day first, so a member's window holds at most one
    row per day of the ledger, also for a card that many people share.
    """
    days = member_days(clean.filter(C.is_type(S.PURCHASE))).withColumn("_day", F.datediff("date", F.lit("1970-01-01")))
    by_day = Window.partitionBy("member").orderBy("_day")
    now = by_day.rangeBetween(1 - ROLLING_DAYS, 0)
    before = by_day.rangeBetween(1 - 2 * ROLLING_DAYS, -ROLLING_DAYS)
    return days.select(
        "member",
        "date",
        F.sum("purchases").over(now).alias("purchases_90d"),
        F.sum("spend").over(now).cast(S.SUM_MONEY).alias("spend_90d"),
        F.coalesce(F.sum("purchases").over(before), F.lit(0)).alias("purchases_before"),
        F.coalesce(F.sum("spend").over(before), F.lit(0)).cast(S.SUM_MONEY).alias("spend_before"),
    )


def valid_purchases(raw: DataFrame) -> DataFrame:
    """Valid raw rows that are purchases."""
    return cleaning.valid_rows(raw).filter(C.is_type(S.PURCHASE))


def shopping_spells(days: DataFrame) -> DataFrame:
    """Spells of purchases at most 7 days apart, from :func:`member_days` or several of its results together."""
    spell = F.session_window(F.col("date").cast("timestamp"), SPELL_GAP)
    return (
        days.groupBy("member", spell)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("purchases").alias("purchases"),
            F.sum("spend").cast(S.SUM_MONEY).alias("spend"),
        )
        .drop("session_window")
    )


def add_partial_totals(raw: DataFrame, path: str, batch: str) -> None:
    """Add the totals of new raw rows to the stored ones; running a batch again replaces what it added."""
    partial = (
        cleaning.valid_rows(raw)
        .groupBy(F.trunc("date", "month").alias("month"), "trx_type", "device")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("value").cast(S.SUM_MONEY).alias("value_sum"),
            F.hll_sketch_agg("member", F.lit(SKETCH_SIZE)).alias("members"),
        )
    )
    partial.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch}")


def ledger_subtotals(spark: SparkSession, path: str) -> DataFrame:
    """Rows, value and distinct members by month, type and device, and for every choice of these.

    Reads only the stored partial totals: their counts add up, and their
    sketches of members are merged. A column that a level leaves out is null.
    """
    return (
        spark.read.parquet(path)
        .cube(*LEVELS)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("value_sum").cast(S.SUM_MONEY).alias("value_sum"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members"),
        )
        # Without any row, the grand total has none either.
        .filter("rows > 0")
    )


# Reference SQL (DuckDB dialect) over the views ledger_clean and ledger_raw.
ROLLING_MEMBER_SPEND_SQL = """
WITH days AS (SELECT DISTINCT member, date FROM ledger_clean WHERE trx_type = 'Purchase')
SELECT d.member, d.date,
       COUNT(*) FILTER (p.date > d.date - 90) AS purchases_90d,
       COALESCE(SUM(p.value) FILTER (p.date > d.date - 90), 0) AS spend_90d,
       COUNT(*) FILTER (p.date <= d.date - 90) AS purchases_before,
       COALESCE(SUM(p.value) FILTER (p.date <= d.date - 90), 0) AS spend_before
FROM days d JOIN ledger_clean p
  ON p.member = d.member AND p.trx_type = 'Purchase' AND p.date BETWEEN d.date - 179 AND d.date
GROUP BY d.member, d.date
"""

SHOPPING_SPELLS_SQL = """
WITH bought AS (
  SELECT member, date, value, date - LAG(date) OVER (PARTITION BY member ORDER BY date) AS gap FROM ledger_raw
  WHERE member IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL AND discount IS NOT NULL
    AND trx_type = 'Purchase' AND device IN ('Payment', 'Loyalty', 'Financial Voucher', 'Loyalty Voucher')
),
numbered AS (
  SELECT *, COUNT(*) FILTER (gap > 7) OVER (PARTITION BY member ORDER BY date) AS spell FROM bought
)
SELECT member, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS purchases, SUM(value) AS spend
FROM numbered GROUP BY member, spell
"""
