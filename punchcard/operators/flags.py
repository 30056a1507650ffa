"""Purchase flags named by the development notes but never derived there.

The return flag works at member-day grain: one row per member and day with a
purchase or a return, so finding the next return day is a window over a
calendar-bounded number of rows per member, and the day-level answer joins
back to the purchase rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.functions import columns as C
from punchcard.operators import cleaning

RETURN_WINDOW_DAYS = 30


def purchase_device_flag(clean: DataFrame) -> DataFrame:
    """Every purchase with flags for its payment device (card payment or voucher)."""
    return clean.filter(C.is_type(S.PURCHASE)).select(
        "seq",
        "member",
        "date",
        "device",
        (F.col("device") == F.lit(S.PAYMENT)).alias("p_device_payment"),
        (F.col("device") == F.lit(S.LOYALTY_VOUCHER)).alias("p_device_voucher"),
    )


def return_flag(raw: DataFrame, window_days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """Valid purchases flagged when the member returns goods within ``window_days``.

    The first return on or after the purchase day counts (a same-day return
    follows the purchase in member order). ``days_to_return`` is null when no
    return follows within the window.
    """
    valid = cleaning.valid_rows(raw)
    days = (
        valid.filter(C.is_type(S.PURCHASE) | C.is_type(S.RETURN))
        .groupBy("member", "date")
        .agg(F.max(C.is_type(S.RETURN)).alias("_has_return"))
    )
    # Walking the member's days backwards, the latest return day seen so far is
    # the first return on or after the current day.
    backwards = Window.partitionBy("member").orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    days = days.withColumn(
        "_next_return", F.last(F.when(F.col("_has_return"), F.col("date")), ignorenulls=True).over(backwards)
    ).select("member", "date", "_next_return")
    purchases = valid.filter(C.is_type(S.PURCHASE)).select("seq", "member", "date", "value")
    gap = F.datediff("_next_return", "date")
    within = gap <= F.lit(window_days)
    return purchases.join(days, ["member", "date"], "left").select(
        "seq",
        "member",
        "date",
        "value",
        C.coalesce_false(within).alias("p_return"),
        F.when(within, gap).cast("int").alias("days_to_return"),
    )


# Reference SQL (DuckDB dialect) over views ledger_clean and ledger_raw.
PURCHASE_DEVICE_FLAG_SQL = """
SELECT seq, member, date, device, device = 'Payment' AS p_device_payment,
       device = 'Loyalty Voucher' AS p_device_voucher
FROM ledger_clean WHERE trx_type = 'Purchase'
"""

RETURN_FLAG_SQL = """
WITH valid AS (
  SELECT * FROM ledger_raw
  WHERE member IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL AND discount IS NOT NULL
    AND trx_type IN ('Activation', 'Purchase', 'Redemption', 'Return')
    AND device IN ('Payment', 'Loyalty', 'Financial Voucher', 'Loyalty Voucher')
),
p AS (
  SELECT p.seq, p.member, p.date, p.value,
         (SELECT MIN(r.date) FROM valid r WHERE r.member = p.member AND r.trx_type = 'Return'
            AND r.date >= p.date) - p.date AS gap
  FROM valid p WHERE p.trx_type = 'Purchase'
)
SELECT seq, member, date, value, COALESCE(gap <= 30, false) AS p_return,
       CAST(CASE WHEN gap <= 30 THEN gap END AS INTEGER) AS days_to_return
FROM p
"""
