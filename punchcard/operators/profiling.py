"""Profiles and simple reports over the raw and clean ledgers.

All are aggregations that combine map-side before their exchange, so a hot
member or day never concentrates raw rows in one task, or plain filters and
top-k selections that Spark runs as distributed partial top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.functions import columns as C
from punchcard.operators import discounts, hot


def ledger_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and exact distinct non-null members of each named table."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("member").alias("members")
        ).select(F.lit(name).alias("table_name"), "rows", "members")
        for name, df in tables.items()
    ]
    return _union_all(parts)


def observation_period(tables: dict[str, DataFrame]) -> DataFrame:
    """First and last non-null day and the number of distinct days of each table."""
    parts = [
        df.agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("days_with_rows"),
        ).select(F.lit(name).alias("table_name"), "first_date", "last_date", "days_with_rows")
        for name, df in tables.items()
    ]
    return _union_all(parts)


def value_counts(stages: dict[str, DataFrame], columns=("trx_type", "device")) -> DataFrame:
    """Frequency and share of each exact label per stage and column; null is its own label."""
    parts = []
    for stage, df in stages.items():
        long = df.select(*columns).unpivot([], list(columns), "column_name", "label")
        counts = long.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("rows"))
        total = F.sum("rows").over(Window.partitionBy("column_name"))
        parts.append(
            counts.select(
                F.lit(stage).alias("stage"),
                "column_name",
                "label",
                "rows",
                (F.col("rows") / total).alias("share"),
            )
        )
    return _union_all(parts)


def column_profile(df: DataFrame) -> DataFrame:
    """Type as read, filled and missing counts of every column, from one aggregate."""
    total = F.count(F.lit(1)).alias("_rows")
    filled = [F.count(F.col(c)).alias(c) for c in df.columns]
    wide = df.agg(total, *filled)
    long = wide.unpivot(["_rows"], df.columns, "column_name", "non_null")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    type_expr = F.lit(None).cast("string")
    for name, kind in types.items():
        type_expr = F.when(F.col("column_name") == name, F.lit(kind)).otherwise(type_expr)
    return long.select(
        "column_name",
        type_expr.alias("data_type"),
        F.col("non_null").cast("bigint").alias("non_null"),
        (F.col("_rows") - F.col("non_null")).cast("bigint").alias("nulls"),
    )


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest seq (export order), columns unchanged."""
    return df.orderBy("seq").limit(n)


def order_ledger(clean: DataFrame, hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS) -> DataFrame:
    """Clean ledger with each row's position in member order and the member's row count.

    Hot members are numbered chunk by chunk (see :mod:`punchcard.operators.hot`).
    """
    base = clean.select(*S.CLEAN_COLUMNS)
    heavy = hot.hot_members(base, hot_rows)
    if heavy is None:
        return _plain_positions(base)
    normal = base.join(heavy, "member", "left_anti")
    crowded = base.join(heavy, "member", "left_semi")
    return _plain_positions(normal).unionByName(hot.chunked_positions(crowded, chunk_rows))


def _plain_positions(base: DataFrame) -> DataFrame:
    w = C.member_window()
    return base.select(
        *S.CLEAN_COLUMNS,
        F.row_number().over(w).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("member")).alias("member_rows"),
    )


def busiest_member(clean: DataFrame) -> str | None:
    """Code with the most rows; ties go to the smallest code as text."""
    top = (
        clean.groupBy("member")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("member").asc())
        .select("member")
        .first()
    )
    return None if top is None else top["member"]


def member_history(clean: DataFrame, member: str | None = None) -> DataFrame:
    """Every row of one member code, compared as exact text ('0010' is not '10').

    The code becomes a literal filter, so it is pushed down to the Parquet scan.
    """
    code = busiest_member(clean) if member is None else member
    return clean.filter(F.col("member") == F.lit(code)).select(*S.CLEAN_COLUMNS)


def daily_ledger_totals(clean: DataFrame) -> DataFrame:
    """Rows, distinct members and exact value and discount sums per day and type."""
    return clean.groupBy("date", "trx_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("member").alias("members"),
        F.sum("value").cast(S.SUM_MONEY).alias("value_sum"),
        F.sum("discount").cast(S.SUM_MONEY).alias("discount_sum"),
    )


def member_monthly_spend(clean: DataFrame) -> DataFrame:
    """Purchases, spend and discount per member and calendar month."""
    return (
        clean.filter(C.is_type(S.PURCHASE))
        .groupBy("member", C.month_start(F.col("date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("value").cast(S.SUM_MONEY).alias("spend"),
            F.sum("discount").cast(S.SUM_MONEY).alias("discount"),
        )
    )


def duplicate_transactions(clean: DataFrame) -> DataFrame:
    """Groups of rows equal in everything but seq, with two or more rows."""
    keys = ["member", "date", "trx_type", "device", "value", "discount"]
    return (
        clean.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .filter(F.col("copies") >= 2)
    )


def same_day_voucher_cycles(clean: DataFrame) -> DataFrame:
    """Member-days with at least one activation and one redemption, with type counts."""
    return (
        clean.groupBy("member", "date")
        .agg(
            F.count_if(C.is_type(S.ACTIVATION)).alias("activations"),
            F.count_if(C.is_type(S.REDEMPTION)).alias("redemptions"),
            F.count_if(C.is_type(S.PURCHASE)).alias("purchases"),
        )
        .filter((F.col("activations") > 0) & (F.col("redemptions") > 0))
    )


def late_rows_report(raw: DataFrame) -> DataFrame:
    """Per load day: rows loaded, rows more than a day late, rows loaded early, worst lateness."""
    load_day = F.to_date("loaded_at")
    lateness = F.datediff(load_day, F.col("date"))
    return (
        raw.select(load_day.alias("load_day"), lateness.alias("lateness"))
        .groupBy("load_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lateness") > 1).alias("late_rows"),
            F.count_if(F.col("lateness") < 0).alias("early_rows"),
            F.max("lateness").cast("int").alias("max_lateness"),
        )
    )


def discount_depth_distribution(clean: DataFrame) -> DataFrame:
    """Rows per trx_type and tenth of gross price discounted (positive gross only)."""
    return (
        clean.filter((F.col("value") + F.col("discount")) > 0)
        .groupBy("trx_type", discounts.discount_bucket().alias("bucket"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def lapsed_members(clean: DataFrame, days: int = 90) -> DataFrame:
    """Members whose last purchase is at least ``days`` before the ledger's last day."""
    end = clean.agg(F.max("date").alias("d")).first()["d"]
    last = (
        clean.filter(C.is_type(S.PURCHASE))
        .groupBy("member")
        .agg(F.max("date").alias("last_purchase"))
    )
    return last.select(
        "member",
        "last_purchase",
        F.datediff(F.lit(end), F.col("last_purchase")).cast("int").alias("days_since"),
    ).filter(F.col("days_since") >= days)


def top_members_by_spend(clean: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` members with the largest purchase spend, ties by code as text."""
    spend = (
        clean.filter(C.is_type(S.PURCHASE))
        .groupBy("member")
        .agg(
            F.sum("value").cast(S.SUM_MONEY).alias("spend"),
            F.count(F.lit(1)).alias("purchases"),
        )
    )
    return rank_top(spend, [F.col("spend").desc(), F.col("member").asc()], n).select(
        "rank", "member", "spend", "purchases"
    )


def rank_top(df: DataFrame, order, n: int) -> DataFrame:
    """Keep the first ``n`` rows in ``order`` (a distributed top-k) and number them.

    Only the ``n`` survivors are numbered, so the single-partition window holds
    at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_activation_to_purchase(clean: DataFrame) -> DataFrame:
    """Days from each member's first activation to their first purchase on or after it."""
    first_act = (
        clean.filter(C.is_type(S.ACTIVATION))
        .groupBy("member")
        .agg(F.min("date").alias("first_activation"))
    )
    # Distinct purchase days first: a busy member contributes one row per day.
    purchases = clean.filter(C.is_type(S.PURCHASE)).select("member", F.col("date").alias("_pd")).distinct()
    after = (
        purchases.join(first_act, "member")
        .filter(F.col("_pd") >= F.col("first_activation"))
        .groupBy("member")
        .agg(F.min("_pd").alias("first_purchase_after"))
    )
    return first_act.join(after, "member", "left").select(
        "member",
        "first_activation",
        "first_purchase_after",
        F.datediff("first_purchase_after", "first_activation").cast("int").alias("days"),
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort still buying N months later.

    Members are de-duplicated to member-months before anything joins, so a
    busy member contributes at most one row per month.
    """
    months = (
        clean.filter(C.is_type(S.PURCHASE))
        .select("member", C.month_start(F.col("date")).alias("month"))
        .distinct()
    )
    first = months.groupBy("member").agg(F.min("month").alias("cohort"))
    active = (
        months.join(first, "member")
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("members"))
    )
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        "cohort",
        "months_since",
        "members",
        "cohort_size",
        (F.col("members") / F.col("cohort_size")).alias("retention"),
    )


def member_day_summary(clean: DataFrame) -> DataFrame:
    """One row per member and day: rows, purchases, spend and voucher movement.

    A compact history that member-level reports can read instead of the full
    ledger. Every column is a plain sum or count, so each task combines its
    rows before the exchange and a busy member-day costs one row per task.
    ``redeemed`` is the voucher credit spent (positive); ``voucher_net`` is the
    day's signed voucher movement.
    """
    purchase = C.is_type(S.PURCHASE)
    zero = F.lit(0).cast(S.MONEY)
    return clean.groupBy("member", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(purchase, 1)).alias("purchases"),
        F.sum(F.when(purchase, F.col("value")).otherwise(zero)).cast(S.SUM_MONEY).alias("spend"),
        F.sum("discount").cast(S.SUM_MONEY).alias("discount"),
        F.count(F.when(C.is_type(S.ACTIVATION), 1)).alias("activations"),
        F.sum(F.when(C.is_type(S.ACTIVATION), F.col("value")).otherwise(zero))
        .cast(S.SUM_MONEY)
        .alias("activated"),
        F.count(F.when(C.is_type(S.REDEMPTION), 1)).alias("redemptions"),
        (-F.sum(F.when(C.is_type(S.REDEMPTION), F.col("value")).otherwise(zero)))
        .cast(S.SUM_MONEY)
        .alias("redeemed"),
        F.sum(C.voucher_amount()).cast(S.SUM_MONEY).alias("voucher_net"),
    )


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def single_row(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row, without a join."""
    cols = [c for p in parts for c in p.columns]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


# Reference SQL (DuckDB dialect) for the profiles above, over views named as the tables.
LEDGER_SUMMARY_SQL = """
SELECT 'ledger_raw' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT member) AS members FROM ledger_raw
UNION ALL
SELECT 'ledger_clean', COUNT(*), COUNT(DISTINCT member) FROM ledger_clean
"""

OBSERVATION_PERIOD_SQL = """
SELECT 'ledger_raw' AS table_name, MIN(date) AS first_date, MAX(date) AS last_date,
       COUNT(DISTINCT date) AS days_with_rows FROM ledger_raw
UNION ALL
SELECT 'ledger_clean', MIN(date), MAX(date), COUNT(DISTINCT date) FROM ledger_clean
"""

COLUMN_PROFILE_SQL = """
SELECT column_name, data_type, non_null, total - non_null AS nulls FROM (
  SELECT COUNT(*) AS total, COUNT(seq) AS seq, COUNT(member) AS member, COUNT(date) AS date,
         COUNT(trx_type) AS trx_type, COUNT(device) AS device, COUNT(value) AS value,
         COUNT(discount) AS discount, COUNT(loaded_at) AS loaded_at FROM ledger_raw
) UNPIVOT (non_null FOR column_name IN (seq, member, date, trx_type, device, value, discount, loaded_at))
JOIN (VALUES ('seq', 'bigint'), ('member', 'bigint'), ('date', 'date'), ('trx_type', 'string'),
             ('device', 'string'), ('value', 'decimal(18,2)'), ('discount', 'decimal(18,2)'),
             ('loaded_at', 'timestamp_ntz')) AS t(name, data_type) ON t.name = column_name
"""

PREVIEW_ROWS_SQL = "SELECT * FROM ledger_raw ORDER BY seq LIMIT 5"

ORDER_LEDGER_SQL = """
SELECT seq, member, date, trx_type, device, value, discount,
       CAST(ROW_NUMBER() OVER (PARTITION BY member ORDER BY date, trx_type, seq) AS INTEGER) AS position,
       COUNT(*) OVER (PARTITION BY member) AS member_rows
FROM ledger_clean
"""

MEMBER_HISTORY_SQL = """
WITH busiest AS (
  SELECT member FROM ledger_clean GROUP BY member ORDER BY COUNT(*) DESC, member ASC LIMIT 1
)
SELECT * FROM ledger_clean WHERE member = (SELECT member FROM busiest)
"""

DAILY_LEDGER_TOTALS_SQL = """
SELECT date, trx_type, COUNT(*) AS rows, COUNT(DISTINCT member) AS members,
       CAST(SUM(value) AS DECIMAL(38,2)) AS value_sum, CAST(SUM(discount) AS DECIMAL(38,2)) AS discount_sum
FROM ledger_clean GROUP BY date, trx_type
"""

MEMBER_DAY_SUMMARY_SQL = """
SELECT member, date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE trx_type = 'Purchase') AS purchases,
       CAST(COALESCE(SUM(value) FILTER (WHERE trx_type = 'Purchase'), 0) AS DECIMAL(38,2)) AS spend,
       CAST(SUM(discount) AS DECIMAL(38,2)) AS discount,
       COUNT(*) FILTER (WHERE trx_type = 'Activation') AS activations,
       CAST(COALESCE(SUM(value) FILTER (WHERE trx_type = 'Activation'), 0) AS DECIMAL(38,2)) AS activated,
       COUNT(*) FILTER (WHERE trx_type = 'Redemption') AS redemptions,
       CAST(-COALESCE(SUM(value) FILTER (WHERE trx_type = 'Redemption'), 0) AS DECIMAL(38,2)) AS redeemed,
       CAST(COALESCE(SUM(value) FILTER (WHERE device = 'Loyalty Voucher'), 0) AS DECIMAL(38,2)) AS voucher_net
FROM ledger_clean GROUP BY member, date
"""

MEMBER_MONTHLY_SPEND_SQL = """
SELECT member, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS purchases,
       CAST(SUM(value) AS DECIMAL(38,2)) AS spend, CAST(SUM(discount) AS DECIMAL(38,2)) AS discount
FROM ledger_clean WHERE trx_type = 'Purchase' GROUP BY ALL
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT member, date, trx_type, device, value, discount, COUNT(*) AS copies,
       MIN(seq) AS first_seq, MAX(seq) AS last_seq
FROM ledger_clean GROUP BY member, date, trx_type, device, value, discount HAVING COUNT(*) >= 2
"""

SAME_DAY_VOUCHER_CYCLES_SQL = """
SELECT member, date,
       COUNT(*) FILTER (WHERE trx_type = 'Activation') AS activations,
       COUNT(*) FILTER (WHERE trx_type = 'Redemption') AS redemptions,
       COUNT(*) FILTER (WHERE trx_type = 'Purchase') AS purchases
FROM ledger_clean GROUP BY member, date
HAVING COUNT(*) FILTER (WHERE trx_type = 'Activation') > 0
   AND COUNT(*) FILTER (WHERE trx_type = 'Redemption') > 0
"""

LATE_ROWS_REPORT_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 1) AS late_rows,
       COUNT(*) FILTER (WHERE CAST(loaded_at AS DATE) - date < 0) AS early_rows,
       CAST(MAX(CAST(loaded_at AS DATE) - date) AS INTEGER) AS max_lateness
FROM ledger_raw GROUP BY 1
"""

DISCOUNT_DEPTH_DISTRIBUTION_SQL = """
SELECT trx_type,
       CAST(CASE WHEN discount < 0 THEN -1
                 ELSE LEAST((CAST(discount * 100 AS BIGINT) * 10)
                            // CAST((value + discount) * 100 AS BIGINT), 10) END AS INTEGER) AS bucket,
       COUNT(*) AS rows
FROM ledger_clean WHERE value + discount > 0 GROUP BY 1, 2
"""

LAPSED_MEMBERS_SQL = """
SELECT member, MAX(date) AS last_purchase,
       CAST((SELECT MAX(date) FROM ledger_clean) - MAX(date) AS INTEGER) AS days_since
FROM ledger_clean WHERE trx_type = 'Purchase' GROUP BY member
HAVING (SELECT MAX(date) FROM ledger_clean) - MAX(date) >= 90
"""

TOP_MEMBERS_BY_SPEND_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY spend DESC, member ASC) AS INTEGER) AS rank, member, spend, purchases
FROM (SELECT member, CAST(SUM(value) AS DECIMAL(38,2)) AS spend, COUNT(*) AS purchases
      FROM ledger_clean WHERE trx_type = 'Purchase' GROUP BY member)
ORDER BY rank LIMIT 100
"""

FIRST_ACTIVATION_TO_PURCHASE_SQL = """
WITH fa AS (SELECT member, MIN(date) AS first_activation FROM ledger_clean
            WHERE trx_type = 'Activation' GROUP BY member),
fp AS (SELECT fa.member, fa.first_activation,
              (SELECT MIN(p.date) FROM ledger_clean p WHERE p.member = fa.member
                 AND p.trx_type = 'Purchase' AND p.date >= fa.first_activation) AS first_purchase_after
       FROM fa)
SELECT member, first_activation, first_purchase_after,
       CAST(first_purchase_after - first_activation AS INTEGER) AS days
FROM fp
"""

COHORT_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT member, CAST(date_trunc('month', date) AS DATE) AS month
  FROM ledger_clean WHERE trx_type = 'Purchase'
),
first AS (SELECT member, MIN(month) AS cohort FROM months GROUP BY member),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM first GROUP BY cohort)
SELECT f.cohort, CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_since,
       COUNT(*) AS members, s.cohort_size, COUNT(*) / s.cohort_size AS retention
FROM months m JOIN first f ON f.member = m.member JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, months_since, s.cohort_size
"""
