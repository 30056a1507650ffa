"""Sketch-based statistics of the raw ledger: distinct members, quantiles, heavy hitters.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
merge map-side, so each task ships a fixed-size summary instead of its rows and
a hot member or day cannot overload one reducer.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ estimates: 5% error is five
# standard deviations away.
DISTINCT_RSD = 0.01
# Estimates below this are replaced by an exact count over just those groups.
EXACT_BELOW = 1000


def approx_distinct_members(raw: DataFrame) -> DataFrame:
    """Estimated distinct members over all rows ('*') and per exact trx_type label."""
    total = raw.agg(
        F.approx_count_distinct("member", DISTINCT_RSD).alias("members"),
        F.count(F.lit(1)).alias("rows"),
    ).select(F.lit("*").alias("trx_type"), "members", "rows")
    per_type = (
        raw.filter(F.col("trx_type").isNotNull())
        .groupBy("trx_type")
        .agg(
            F.approx_count_distinct("member", DISTINCT_RSD).alias("members"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return total.unionByName(per_type)


def approx_daily_distinct_members(raw: DataFrame) -> DataFrame:
    """Estimated active members per day, exact for the quiet days.

    Every day gets a HyperLogLog++ estimate. Days whose estimate is small are
    recounted exactly, reading only those days' rows: a day list bounded by the
    calendar joins back, and the exact distinct count shuffles at most
    ``EXACT_BELOW`` members per such day.
    """
    dated = raw.filter(F.col("date").isNotNull())
    estimates = dated.groupBy("date").agg(
        F.approx_count_distinct("member", DISTINCT_RSD).alias("estimate"),
        F.count(F.lit(1)).alias("rows"),
    )
    quiet = estimates.filter(F.col("estimate") < EXACT_BELOW).select("date")
    exact = (
        dated.join(F.broadcast(quiet), "date", "left_semi")
        .groupBy("date")
        .agg(F.count_distinct("member").alias("exact"))
    )
    return estimates.join(exact, "date", "left").select(
        "date",
        F.coalesce("exact", "estimate").cast("bigint").alias("members"),
        "rows",
    )


def member_row_counts(raw: DataFrame) -> DataFrame:
    """Rows per non-null member (a map-side combined count)."""
    return raw.filter(F.col("member").isNotNull()).groupBy("member").agg(
        F.count(F.lit(1)).alias("rows")
    )


def member_history_length_quantiles(
    raw: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of rows per member, the exact maximum and the member count."""
    counts = member_row_counts(raw)
    agg = counts.agg(
        F.percentile_approx("rows", list(qs), accuracy).alias("_q"),
        F.max("rows").alias("_max"),
        F.count(F.lit(1)).alias("members"),
    )
    levels = F.array(*[F.lit(float(q)) for q in (*qs, 1.0)])
    values = F.concat(F.col("_q"), F.array(F.col("_max")))
    return agg.select(F.posexplode(values).alias("_i", "rows_per_member"), "members", levels.alias("_l")).select(
        F.element_at("_l", F.col("_i") + 1).alias("q"),
        F.col("rows_per_member").cast("bigint").alias("rows_per_member"),
        "members",
    )


def heavy_hitter_members(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Members holding at least ``share`` of the rows with a known member.

    Per-member counts combine map-side, so the house card's rows never meet in
    one task; the total is one scalar read first, and only members above the
    share (at most ``1 / share`` of them) survive the filter.
    """
    known = raw.filter(F.col("member").isNotNull())
    n = known.count()
    # rows >= share * n, compared in integers so an exact 1% is never lost to rounding.
    part = Fraction(str(share))
    big_enough = F.col("rows") * F.lit(part.denominator) >= F.lit(part.numerator * n)
    return member_row_counts(raw).filter(big_enough).select(
        "member", "rows", (F.col("rows") / F.lit(float(n))).alias("share")
    )


# Reference SQL (DuckDB dialect) over the view ledger_raw; the count here is exact.
HEAVY_HITTER_MEMBERS_SQL = """
WITH c AS (SELECT member, COUNT(*) AS rows FROM ledger_raw WHERE member IS NOT NULL GROUP BY member)
SELECT member, rows, rows / (SELECT SUM(rows) FROM c) AS share FROM c
WHERE rows >= 0.01 * (SELECT SUM(rows) FROM c)
"""
