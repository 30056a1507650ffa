"""How much of the outstanding voucher credit will still be used within a year.

Credit is used oldest first, so a member's credits and spends, laid end to end,
cover the same stretch of money (see :mod:`punchcard.operators.credit_spend`).
Only their months matter here: each member has one starting point per month with
credit and one per month with spend, and between two neighbouring points lies
money issued in one month and used in one month. A member has at most two points
a month, and all members together one total per pair of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.operators import hot
from punchcard.operators.credit_spend import CREDIT_CTES, opening_credit, stored_movements

OLDEST_AGE = 24
MONTHS_AHEAD = 12
# Stands for "not used yet" among months of use, and for "no credit here" among months of issue.
NO_MONTH = -1


def month_number(day):
    return F.year(day) * 12 + F.month(day) - 1


def credit_use_by_month(moves: DataFrame) -> DataFrame:
    """Credit by month of issue (``issued_in``) and of use (``used_in``, NO_MONTH: unused), as month numbers."""
    zero = F.lit(0).cast(S.SUM_MONEY)
    credit, spend = F.greatest("amount", F.lit(0)), -F.least("amount", F.lit(0))
    months = moves.groupBy("member", month_number(F.col("date")).alias("m")).agg(
        (F.max("_cin") - F.sum(credit)).alias("cin"),
        (F.max("_cout") - F.sum(spend)).alias("cout"),
        F.sum(credit).alias("credit"),
        F.sum(spend).alias("spend"),
    )

    def point(at, issued_in, used_in):
        return F.struct(at.cast(S.SUM_MONEY).alias("at"), issued_in.cast("int").alias("i"), used_in.cast("int").alias("u"))

    none, closed, m = F.lit(None), F.lit(NO_MONTH), F.col("m")
    starts = months.join(opening_credit(moves), "member").select(
        "member",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("credit") > 0, point(F.col("_open") + F.col("cin"), m, none)),
                    F.when(F.col("spend") > 0, point(F.col("cout"), none, m)),
                )
            )
        ).alias("p"),
    )
    totals = moves.groupBy("member").agg(F.max("_cin").alias("cin"), F.max("_cout").alias("cout"), F.max(F.col("_cout") - F.col("_cin")).alias("low"))
    ends = totals.select(
        "member",
        F.explode(F.array(point(F.col("cin") + F.greatest("low", zero), closed, none), point(F.col("cout"), none, closed))).alias("p"),
    )
    w = Window.partitionBy("member").orderBy("at")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    return (
        starts.unionByName(ends)
        .select("member", "p.*")
        .select(
            F.last("i", ignorenulls=True).over(so_far).alias("issued_in"),
            F.last("u", ignorenulls=True).over(so_far).alias("used_in"),
            (F.lead("at").over(w) - F.col("at")).alias("amount"),
        )
        .filter((F.col("issued_in") != NO_MONTH) & (F.col("amount") > 0))
        .groupBy("issued_in", "used_in")
        .agg(F.sum("amount").cast(S.SUM_MONEY).alias("amount"))
    )


def voucher_use_forecast(clean: DataFrame, hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS) -> DataFrame:
    """Per month with issued credit: what was issued, what is unused, and what of that members will use in a year.

    The share of credit used at each age in months (24 and more as one) comes
    from all months of issue up to the ledger's last month; the forecast lets the
    unused credit age on by twelve months at these shares. An empty ledger gives
    an empty result.
    """
    last_month = clean.agg(month_number(F.max("date"))).first()[0]
    used = credit_use_by_month(stored_movements(clean, hot_rows, chunk_rows))
    issued = used.groupBy("issued_in").agg(
        F.sum("amount").cast(S.SUM_MONEY).alias("issued"),
        F.coalesce(F.sum(F.when(F.col("used_in") == NO_MONTH, F.col("amount"))), F.lit(0)).cast(S.SUM_MONEY).alias("unused"),
    )
    end = F.lit(last_month).cast("int")

    every = issued.select("issued_in", "issued", F.explode(F.sequence("issued_in", end)).alias("used_in"))
    w = Window.partitionBy("issued_in").orderBy("used_in").rowsBetween(Window.unboundedPreceding, 0)
    age = F.least(F.col("used_in") - F.col("issued_in"), F.lit(OLDEST_AGE))
    shares = (
        every.join(used, ["issued_in", "used_in"], "left")
        .withColumn("amount", F.coalesce("amount", F.lit(0)))
        .select(age.alias("age"), "amount", (F.col("issued") - F.sum("amount").over(w) + F.col("amount")).alias("before"))
        .filter("age > 0")
        .groupBy("age")
        .agg((F.sum("amount").cast("double") / F.nullif(F.sum("before").cast("double"), F.lit(0.0))).alias("share"))
    )
    ahead = issued.select("*", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_AHEAD))).alias("ahead")).withColumn(
        "age", F.least(end + F.col("ahead") - F.col("issued_in"), F.lit(OLDEST_AGE))
    )
    return (
        ahead.join(shares, "age", "left")
        .groupBy("issued_in", "issued", "unused")
        .agg(F.product(1 - F.coalesce("share", F.lit(0.0))).alias("kept"))
        .select(
            F.make_date(F.floor(F.col("issued_in") / 12).cast("int"), F.col("issued_in") % 12 + 1, F.lit(1)).alias("month"),
            "issued",
            "unused",
            (F.col("unused").cast("double") * (1 - F.col("kept"))).alias("expected_use"),
        )
    )


# Reference SQL (DuckDB dialect) over the view ledger_clean: every credit against every spend that overlaps it.
VOUCHER_USE_FORECAST_SQL = f"""
WITH {CREDIT_CTES},
last_month AS (SELECT date_trunc('month', MAX(date)) AS e FROM ledger_clean),
used AS (
  SELECT date_trunc('month', c.date) AS m, date_trunc('month', u.date) AS s,
         SUM(LEAST(c.p_first + c.amount, u.hi) - GREATEST(c.p_first, u.lo)) AS used
  FROM credits c JOIN spends u ON u.member = c.member AND u.lo < c.p_first + c.amount AND c.p_first < u.hi
  GROUP BY ALL
),
issued AS (SELECT date_trunc('month', date) AS m, SUM(amount) AS issued FROM credits GROUP BY ALL),
ages AS (
  SELECT i.m, LEAST(date_diff('month', i.m, g.s), 24) AS age,
         COALESCE((SELECT used FROM used u WHERE u.m = i.m AND u.s = g.s), 0) AS used,
         i.issued - COALESCE((SELECT SUM(used) FROM used u WHERE u.m = i.m AND u.s < g.s), 0) AS unused
  FROM issued i, last_month, LATERAL (SELECT unnest(generate_series(i.m + INTERVAL 1 MONTH, e, INTERVAL 1 MONTH)) AS s) g
),
shares AS (SELECT age, CAST(SUM(used) AS DOUBLE) / NULLIF(CAST(SUM(unused) AS DOUBLE), 0) AS share FROM ages GROUP BY age),
finally AS (
  SELECT i.m, i.issued, i.issued - COALESCE((SELECT SUM(used) FROM used u WHERE u.m = i.m), 0) AS unused FROM issued i
)
SELECT CAST(f.m AS DATE) AS month, CAST(f.issued AS DECIMAL(38,2)) AS issued, CAST(f.unused AS DECIMAL(38,2)) AS unused,
       CAST(f.unused AS DOUBLE) * (1 - PRODUCT(1 - COALESCE(sh.share, 0))) AS expected_use
FROM finally f CROSS JOIN last_month CROSS JOIN range(1, 13) a(n)
LEFT JOIN shares sh ON sh.age = LEAST(date_diff('month', f.m, e) + a.n, 24)
GROUP BY f.m, f.issued, f.unused
"""
