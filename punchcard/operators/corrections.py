"""Manual corrections against the clean ledger.

Each clean row takes the new_date of its latest correction that sets one
(by issued_at, then corr_id), and likewise new_value. Corrections are reduced
to one row per seq with a map-side combined ``max`` over structs before they
meet the ledger, so the join sees at most one row per seq.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.operators import vouchers


def distinct_corrections(corrections: DataFrame) -> DataFrame:
    """One record per corr_id (exact repeats collapse)."""
    return corrections.dropDuplicates(["corr_id"])


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Per seq: the latest non-null new_date and new_value, each chosen on its own."""
    recs = distinct_corrections(corrections)

    def latest(col: str):
        pick = F.when(F.col(col).isNotNull(), F.struct("issued_at", "corr_id", col))
        return F.max(pick)[col].alias(col)

    return recs.groupBy("seq").agg(latest("new_date"), latest("new_value"))


def apply_corrections(clean: DataFrame, corrections: DataFrame) -> DataFrame:
    """Clean ledger with corrected date and value and a ``corrected`` flag.

    Corrections naming no ledger row change nothing; a correction that sets
    neither field still marks its row as corrected.
    """
    fixes = latest_corrections(corrections).withColumn("_hit", F.lit(True))
    joined = clean.join(fixes, "seq", "left")
    return joined.select(
        "seq",
        "member",
        F.coalesce("new_date", "date").alias("date"),
        "trx_type",
        "device",
        F.coalesce("new_value", "value").cast(S.MONEY).alias("value"),
        "discount",
        F.coalesce("_hit", F.lit(False)).alias("corrected"),
    )


def dangling_corrections(clean: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections (one per corr_id) whose seq is not a row of the clean ledger."""
    return (
        distinct_corrections(corrections)
        .join(clean.select("seq"), "seq", "left_anti")
        .select("corr_id", "seq", "issued_at", "reason")
    )


def corrected_members(clean: DataFrame, corrections: DataFrame) -> DataFrame:
    """Distinct members owning at least one row named by a correction."""
    named = corrections.select("seq").distinct()
    return clean.join(named, "seq", "left_semi").select("member").distinct()


def redate_orphan_redemptions(clean: DataFrame) -> DataFrame:
    """For each redemption without a purchase that day, the member's nearest purchase day.

    Of two equally near days the earlier one; null where the member never
    bought. Days are looked up once per member and day, so a member's window
    holds at most one row per calendar day, however many rows the member has.
    """
    orphans = vouchers.orphan_redemptions(clean).select("seq", "member", "date", "value")
    bought = vouchers.purchase_days(clean).withColumn("_bought", F.col("date"))
    asked = orphans.select("member", "date").distinct().withColumn("_bought", F.lit(None).cast("date"))
    w = Window.partitionBy("member").orderBy("date")
    before = F.last("_bought", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("_bought", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    days = bought.unionByName(asked).select("member", "date", "_bought", before.alias("_before"), after.alias("_after"))
    nearer = F.datediff("_after", "date") < F.datediff("date", "_before")
    nearest = days.filter("_bought IS NULL").select(
        "member", "date", F.when(nearer | F.col("_before").isNull(), F.col("_after")).otherwise(F.col("_before")).alias("new_date")
    )
    return orphans.join(nearest, ["member", "date"]).select(
        "seq", "member", "date", "value", "new_date", F.datediff("new_date", "date").alias("days")
    )


def redating_corrections(proposals: DataFrame, issued_at: dt.datetime, last_corr_id: int = 0) -> DataFrame:
    """Proposals that name a day, as corrections for :func:`apply_corrections`, numbered after ``last_corr_id``."""
    return proposals.filter("new_date IS NOT NULL").select(
        (F.lit(last_corr_id) + 1 + F.col("seq") - F.lit(proposals.agg(F.min("seq")).first()[0])).cast("bigint").alias("corr_id"),
        "seq",
        "new_date",
        F.lit(None).cast(S.MONEY).alias("new_value"),
        F.lit(issued_at).cast("timestamp_ntz").alias("issued_at"),
        F.lit("nearest purchase day").alias("reason"),
    )


# Reference SQL (DuckDB dialect) over views ledger_clean and ledger_corrections.
APPLY_LEDGER_CORRECTIONS_SQL = """
WITH recs AS (SELECT DISTINCT * FROM ledger_corrections),
d AS (
  SELECT seq, new_date FROM (
    SELECT seq, new_date, ROW_NUMBER() OVER (PARTITION BY seq ORDER BY issued_at DESC, corr_id DESC) AS pos
    FROM recs WHERE new_date IS NOT NULL) WHERE pos = 1
),
v AS (
  SELECT seq, new_value FROM (
    SELECT seq, new_value, ROW_NUMBER() OVER (PARTITION BY seq ORDER BY issued_at DESC, corr_id DESC) AS pos
    FROM recs WHERE new_value IS NOT NULL) WHERE pos = 1
)
SELECT c.seq, c.member, COALESCE(d.new_date, c.date) AS date, c.trx_type, c.device,
       CAST(COALESCE(v.new_value, c.value) AS DECIMAL(18,2)) AS value, c.discount,
       c.seq IN (SELECT seq FROM recs) AS corrected
FROM ledger_clean c LEFT JOIN d ON d.seq = c.seq LEFT JOIN v ON v.seq = c.seq
"""

DANGLING_CORRECTIONS_SQL = """
SELECT DISTINCT corr_id, seq, issued_at, reason FROM ledger_corrections
WHERE seq NOT IN (SELECT seq FROM ledger_clean)
"""

REDATE_ORPHAN_REDEMPTIONS_SQL = """
WITH bought AS (SELECT DISTINCT member, date FROM ledger_clean WHERE trx_type = 'Purchase'),
orphans AS (
  SELECT seq, member, date, value FROM ledger_clean c
  WHERE trx_type = 'Redemption' AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.member = c.member AND b.date = c.date)
)
SELECT o.seq, o.member, o.date, o.value,
       ARG_MIN(b.date, ABS(b.date - o.date) * 2 + CAST(b.date > o.date AS INTEGER)) AS new_date,
       CAST(new_date - o.date AS INTEGER) AS days
FROM orphans o LEFT JOIN bought b ON b.member = o.member
GROUP BY o.seq, o.member, o.date, o.value
"""
