"""Which spends use up each voucher credit, first in, first out.

A member's voucher credit is spent oldest first. Laid end to end, credits and
spends each cover a stretch of money: credit ``k`` covers ``[start_k, end_k)``
of all credit the member ever held, and spend ``j`` covers
``[lo_j, hi_j)`` of all money the member ever spent. Credit held before the
ledger starts comes first; its size is the amount that keeps the balance from
going negative (the feature job's never-negative top-up). The spend that first
uses credit ``k`` is the one whose stretch contains ``start_k``; the spend
that uses its last cent contains ``end_k - 0.01``.

Finding the spend that contains a point is an interval lookup. It runs as a
window over ``(member, money bucket)``: each spend is listed in every bucket
of width ``bucket`` its stretch touches, each credit point in its own bucket,
and the latest spend starting at or before a point is the one that contains
it. A window partition holds at most ``bucket`` divided by the smallest
amount, plus two, rows of each kind, however long the member's history, so
a hot member's lookups spread over many tasks. Running sums use the chunked
path of :mod:`punchcard.operators.hot` for hot members.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.functions import columns as C
from punchcard.operators import hot, vouchers
from punchcard.session import checkpoint_root

# Width of a money bucket in the interval lookup (currency units).
BUCKET = Decimal("500")
CENT = Decimal("0.01")


def kept_voucher_rows(clean: DataFrame) -> DataFrame:
    """Non-zero voucher rows without orphan redemptions, as ``seq, member, date, trx_type, amount``.

    Only redemptions need the purchase-day lookup, so only they are joined
    (a semi join to the member's de-duplicated purchase days); other rows
    pass straight through.
    """
    v = clean.filter(C.is_voucher() & (F.col("value") != 0)).select(
        "seq", "member", "date", "trx_type", F.col("value").alias("amount")
    )
    redemption = C.is_type(S.REDEMPTION)
    attached = v.filter(redemption).join(vouchers.purchase_days(clean), ["member", "date"], "left_semi")
    return v.filter(~redemption).unionByName(attached.select(*v.columns))


def voucher_movements(clean: DataFrame, hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS) -> DataFrame:
    """Kept voucher rows with credit and spend running totals in member order.

    ``_cin``: credit received through the row; ``_cout``: money spent through it.
    """
    zero = F.lit(0).cast(S.MONEY)
    v = kept_voucher_rows(clean)
    sums = {
        "_cin": F.greatest("amount", zero),
        "_cout": -F.least("amount", zero),
    }
    out = hot.member_running_sums(v, sums, hot_rows, chunk_rows)
    return out.withColumns({c: F.col(c).cast(S.SUM_MONEY) for c in sums})


def stored_movements(clean: DataFrame, hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS) -> DataFrame:
    """:func:`voucher_movements`, written once to the shared checkpoint folder.

    The reports read the movements several times (opening credit, matching,
    month-end spend); a reliable checkpoint computes the scan, the semi join
    and the running sums once and cuts the lineage, so a lost executor
    re-reads stored files instead of recomputing the windows.
    """
    checkpoint_root(clean.sparkSession)
    return voucher_movements(clean, hot_rows, chunk_rows).checkpoint(eager=True)


def redemption_after_activation(
    clean: DataFrame, bucket=BUCKET, hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS
) -> DataFrame:
    """For every voucher credit: the spends that first use it and use it up, and after how many days.

    One row per positive voucher row (activations) of the ledger after orphan
    removal. Spend columns are null while the credit is not (fully) spent at
    the end of the ledger.
    """
    moves = stored_movements(clean, hot_rows, chunk_rows)
    return credit_matches(moves, opening_credit(moves), bucket).select(*MATCH_COLUMNS)


MATCH_COLUMNS = [
    "member",
    "seq",
    "date",
    "credit",
    "first_spend_seq",
    "first_spend_date",
    "days_to_first_spend",
    "used_up_seq",
    "used_up_date",
    "days_to_used_up",
]


def opening_credit(moves: DataFrame) -> DataFrame:
    """Credit each member held before the ledger starts: the largest shortfall of credit against spend."""
    return moves.groupBy("member").agg(
        F.greatest(F.max(F.col("_cout") - F.col("_cin")), F.lit(0)).cast(S.SUM_MONEY).alias("_open")
    )


def credit_matches(moves: DataFrame, opening: DataFrame, bucket=BUCKET) -> DataFrame:
    """Match columns for every credit, plus its stretch ``_start`` and ``_end``."""
    bucket = Decimal(str(bucket))
    width = F.lit(bucket)
    m = moves.join(opening, "member")

    def item(b, pos, kind: int, point):
        return F.struct(
            b.cast("bigint").alias("b"),
            pos.cast(S.SUM_MONEY).alias("pos"),
            F.lit(kind).alias("kind"),
            point.alias("point"),
        )

    def bucket_of(x):
        return F.floor(x / width)

    # A spend is listed in every bucket its stretch [lo, hi) touches.
    lo = F.col("_cout") + F.col("amount")
    spend_items = F.transform(
        F.sequence(bucket_of(lo).cast("bigint"), bucket_of(F.col("_cout") - F.lit(CENT)).cast("bigint")),
        lambda b: item(b, F.greatest(lo, b * width), 0, F.lit(None).cast("int")),
    )
    # A credit is looked up at its first and at its last cent.
    start = F.col("_open") + F.col("_cin") - F.col("amount")
    last_cent = F.col("_open") + F.col("_cin") - F.lit(CENT)
    credit_items = F.array(
        item(bucket_of(start), start, 1, F.lit(0)),
        item(bucket_of(last_cent), last_cent, 1, F.lit(1)),
    )
    items = m.select(
        "member",
        "seq",
        "date",
        "amount",
        "_cout",
        (F.col("_open") + F.col("_cin")).alias("_end"),
        F.explode(F.when(F.col("amount") < 0, spend_items).otherwise(credit_items)).alias("_it"),
    ).select("member", "seq", "date", "amount", "_cout", "_end", "_it.*")

    w = Window.partitionBy("member", "b").orderBy("pos", "kind").rowsBetween(Window.unboundedPreceding, 0)
    is_spend = F.col("kind") == 0
    looked = items.withColumns(
        {
            "_m_seq": F.last(F.when(is_spend, F.col("seq")), ignorenulls=True).over(w),
            "_m_date": F.last(F.when(is_spend, F.col("date")), ignorenulls=True).over(w),
            "_m_hi": F.last(F.when(is_spend, F.col("_cout")), ignorenulls=True).over(w),
        }
    ).filter(~is_spend)
    inside = F.col("pos") < F.col("_m_hi")

    def at(point: int, col: str):
        return F.max(F.when((F.col("point") == point) & inside, F.col(col)))

    per_credit = looked.groupBy("seq").agg(
        F.any_value("member").alias("member"),
        F.any_value("date").alias("date"),
        F.any_value("amount").alias("amount"),
        F.any_value("_end").alias("_end"),
        at(0, "_m_seq").alias("first_spend_seq"),
        at(0, "_m_date").alias("first_spend_date"),
        at(1, "_m_seq").alias("used_up_seq"),
        at(1, "_m_date").alias("used_up_date"),
    )
    return per_credit.select(
        "member",
        "seq",
        "date",
        F.col("amount").cast(S.MONEY).alias("credit"),
        "first_spend_seq",
        "first_spend_date",
        F.datediff("first_spend_date", "date").cast("int").alias("days_to_first_spend"),
        "used_up_seq",
        "used_up_date",
        F.datediff("used_up_date", "date").cast("int").alias("days_to_used_up"),
        (F.col("_end") - F.col("amount")).cast(S.SUM_MONEY).alias("_start"),
        F.col("_end").cast(S.SUM_MONEY).alias("_end"),
    )


# Upper ends (days, inclusive) and names of the age bands of outstanding credit.
AGE_BANDS = ((30, "0-30 days"), (90, "31-90 days"), (180, "91-180 days"), (365, "181-365 days"))
OLDEST_BAND = "over 365 days"
OPENING_BAND = "before ledger"


def age_band(days):
    band = F.lit(OLDEST_BAND)
    for upper, name in reversed(AGE_BANDS):
        band = F.when(days <= upper, F.lit(name)).otherwise(band)
    return band


def voucher_credit_age(
    clean: DataFrame, bucket=BUCKET, hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS
) -> DataFrame:
    """Outstanding voucher credit at each month end by age band, oldest credit spent first.

    A credit is outstanding at a month end from its own month until the month
    before the spend that uses its last cent; what is left of it is its
    stretch beyond the member's total spend at that month end. Credit held
    before the ledger starts has its own band. Per month, the bands add up to
    the members' never-negative month-end balances. Credits are spread over
    at most the months they stay outstanding, and member-month spend totals
    come from a grid bounded by the calendar.
    """
    last_day = clean.agg(F.max("date").alias("d")).first()["d"]
    last_month = C.month_start(F.lit(last_day))
    one_month = F.expr("INTERVAL 1 MONTH")
    moves = stored_movements(clean, hot_rows, chunk_rows)
    opening = opening_credit(moves)

    # Member's total spend at every month end from its first month on. A kept
    # redemption shares its day with a purchase, so the first day of the
    # ledger without orphans is the first day of a non-redemption row.
    firsts = (
        clean.filter(~C.is_type(S.REDEMPTION)).groupBy("member").agg(F.min("date").alias("_first"))
    )
    grid = firsts.select(
        "member", F.explode(F.sequence(C.month_start(F.col("_first")), last_month, one_month)).alias("month")
    )
    closing = moves.groupBy("member", C.month_start(F.col("date")).alias("month")).agg(
        F.max("_cout").alias("_close")
    )
    upto = Window.partitionBy("member").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    spent = (
        grid.join(closing, ["member", "month"], "left")
        .withColumn(
            "_spent", F.coalesce(F.last("_close", ignorenulls=True).over(upto), F.lit(0)).cast(S.SUM_MONEY)
        )
        .select("member", "month", "_spent")
    )

    matches = credit_matches(moves, opening, bucket)
    first_month = C.month_start(F.col("date"))
    final_month = F.coalesce(F.add_months(C.month_start(F.col("used_up_date")), -1), last_month)
    alive = matches.select(
        "member",
        "date",
        "credit",
        "_start",
        "_end",
        F.explode(
            F.when(final_month >= first_month, F.sequence(first_month, final_month, one_month)).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("month"),
    )
    left = F.least(F.col("credit"), F.col("_end") - F.greatest(F.col("_start"), F.col("_spent")))
    dated = alive.join(spent, ["member", "month"]).select(
        "month",
        age_band(F.datediff(F.last_day("month"), F.col("date"))).alias("age_band"),
        left.alias("_left"),
    )
    before = (
        spent.join(opening, "member")
        .filter(F.col("_spent") < F.col("_open"))
        .select("month", F.lit(OPENING_BAND).alias("age_band"), (F.col("_open") - F.col("_spent")).alias("_left"))
    )
    return (
        dated.unionByName(before)
        .filter(F.col("_left") > 0)
        .groupBy("month", "age_band")
        .agg(
            F.count(F.lit(1)).alias("credits"),
            F.sum("_left").cast(S.SUM_MONEY).alias("outstanding"),
        )
    )


# Days after activation at which unspent credit is measured.
BREAKAGE_HORIZONS = (90, 180, 365)


def voucher_breakage(
    clean: DataFrame,
    horizons=BREAKAGE_HORIZONS,
    bucket=BUCKET,
    hot_rows: int = hot.HOT_ROWS,
    chunk_rows: int = hot.CHUNK_ROWS,
) -> DataFrame:
    """Share of each activation month's credit still unspent 90, 180 and 365 days later.

    Oldest credit is spent first. A credit counts for a horizon only when the
    ledger reaches its activation day plus the horizon. What is left of it
    then is its stretch beyond the member's total spend through that day. The
    member's spend through a day is an as-of lookup at member-day grain: one
    closing row per member and day with a spend, plus one row per distinct
    member and query day, so each member's window is bounded by the calendar.
    """
    last_day = clean.agg(F.max("date").alias("d")).first()["d"]
    moves = stored_movements(clean, hot_rows, chunk_rows)
    matches = credit_matches(moves, opening_credit(moves), bucket)
    asked = matches.select(
        "member",
        "seq",
        "date",
        "credit",
        "_start",
        "_end",
        F.explode(F.array(*[F.lit(int(h)) for h in horizons])).alias("horizon_days"),
    ).withColumn("_at", F.date_add("date", F.col("horizon_days")))
    mature = asked.filter(F.col("_at") <= F.lit(last_day))

    closing = (
        moves.filter(F.col("amount") < 0)
        .groupBy("member", F.col("date").alias("_day"))
        .agg(F.max("_cout").alias("_close"))
        .select("member", "_day", F.lit(0).alias("_kind"), "_close")
    )
    queries = mature.select("member", F.col("_at").alias("_day")).distinct().select(
        "member", "_day", F.lit(1).alias("_kind"), F.lit(None).cast(S.SUM_MONEY).alias("_close")
    )
    upto = Window.partitionBy("member").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    spent = (
        closing.unionByName(queries)
        .withColumn("_spent", F.coalesce(F.last("_close", ignorenulls=True).over(upto), F.lit(0)))
        .filter(F.col("_kind") == 1)
        .select("member", F.col("_day").alias("_at"), "_spent")
    )
    left = F.greatest(
        F.lit(0), F.least(F.col("credit"), F.col("_end") - F.greatest(F.col("_start"), F.col("_spent")))
    )
    return (
        mature.join(spent, ["member", "_at"])
        .groupBy(C.month_start(F.col("date")).alias("month"), "horizon_days")
        .agg(
            F.count(F.lit(1)).alias("credits"),
            F.sum("credit").cast(S.SUM_MONEY).alias("credit"),
            F.sum(left).cast(S.SUM_MONEY).alias("unspent"),
        )
        .withColumn("unspent_share", F.col("unspent").cast("double") / F.col("credit").cast("double"))
    )


# Reference SQL (DuckDB dialect) over the view ledger_clean: the same matching
# written as running sums and a range join of credit points into spend stretches.
CREDIT_CTES = """
kept AS (
  SELECT * FROM ledger_clean c
  WHERE c.trx_type <> 'Redemption'
     OR EXISTS (SELECT 1 FROM ledger_clean p
                WHERE p.member = c.member AND p.date = c.date AND p.trx_type = 'Purchase')
),
v AS (
  SELECT seq, member, date, trx_type, value AS amount FROM kept
  WHERE device = 'Loyalty Voucher' AND value <> 0
),
s AS (
  SELECT *,
         SUM(CASE WHEN amount > 0 THEN amount ELSE 0 END) OVER w AS cin,
         SUM(CASE WHEN amount < 0 THEN -amount ELSE 0 END) OVER w AS cout
  FROM v
  WINDOW w AS (PARTITION BY member ORDER BY date, trx_type, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
o AS (SELECT member, GREATEST(MAX(cout - cin), 0) AS open FROM s GROUP BY member),
credits AS (
  SELECT s.seq, s.member, s.date, s.amount,
         o.open + s.cin - s.amount AS p_first, o.open + s.cin - 0.01 AS p_last
  FROM s JOIN o USING (member) WHERE s.amount > 0
),
spends AS (SELECT seq, member, date, cout + amount AS lo, cout AS hi FROM s WHERE amount < 0)
"""

REDEMPTION_AFTER_ACTIVATION_SQL = f"""
WITH {CREDIT_CTES}
SELECT c.member, c.seq, c.date, CAST(c.amount AS DECIMAL(18,2)) AS credit,
       f.seq AS first_spend_seq, f.date AS first_spend_date,
       CAST(f.date - c.date AS INTEGER) AS days_to_first_spend,
       u.seq AS used_up_seq, u.date AS used_up_date,
       CAST(u.date - c.date AS INTEGER) AS days_to_used_up
FROM credits c
LEFT JOIN spends f ON f.member = c.member AND f.lo <= c.p_first AND c.p_first < f.hi
LEFT JOIN spends u ON u.member = c.member AND u.lo <= c.p_last AND c.p_last < u.hi
"""

# Outstanding credit by month end and age band, without the matching: every
# credit is tried at every month end from its own month on, and what is left
# of its stretch beyond the member's spend by then is kept when positive.
VOUCHER_CREDIT_AGE_SQL = f"""
WITH {CREDIT_CTES},
bounds AS (SELECT MAX(date) AS last_day FROM ledger_clean),
firsts AS (SELECT member, MIN(date) AS first_day FROM ledger_clean WHERE trx_type <> 'Redemption' GROUP BY member),
months AS (
  SELECT member, CAST(unnest(generate_series(date_trunc('month', first_day), date_trunc('month', last_day),
                                             INTERVAL 1 MONTH)) AS DATE) AS month
  FROM firsts, bounds
),
spent AS (
  SELECT m.member, m.month,
         COALESCE((SELECT MAX(s.cout) FROM s WHERE s.member = m.member
                   AND s.date < m.month + INTERVAL 1 MONTH), 0) AS spent
  FROM months m
),
aged AS (
  SELECT p.month,
         CASE WHEN last_day(p.month) - c.date <= 30 THEN '0-30 days'
              WHEN last_day(p.month) - c.date <= 90 THEN '31-90 days'
              WHEN last_day(p.month) - c.date <= 180 THEN '91-180 days'
              WHEN last_day(p.month) - c.date <= 365 THEN '181-365 days'
              ELSE 'over 365 days' END AS age_band,
         LEAST(c.amount, c.p_first + c.amount - GREATEST(c.p_first, p.spent)) AS left_over
  FROM credits c JOIN spent p ON p.member = c.member AND p.month >= date_trunc('month', c.date)
  UNION ALL
  SELECT p.month, 'before ledger', o.open - p.spent
  FROM spent p JOIN o USING (member)
)
SELECT month, age_band, COUNT(*) AS credits, CAST(SUM(left_over) AS DECIMAL(38,2)) AS outstanding
FROM aged WHERE left_over > 0 GROUP BY month, age_band
"""

# Unspent share of each activation month's credit after each horizon, with the
# member's spend through the horizon day found by a correlated subquery.
VOUCHER_BREAKAGE_SQL = f"""
WITH {CREDIT_CTES},
bounds AS (SELECT MAX(date) AS last_day FROM ledger_clean),
asked AS (
  SELECT c.*, h.horizon_days, CAST(c.date + h.horizon_days AS DATE) AS at_day
  FROM credits c, (VALUES (90), (180), (365)) h(horizon_days), bounds b
  WHERE c.date + h.horizon_days <= b.last_day
),
measured AS (
  SELECT a.*, COALESCE((SELECT MAX(s.cout) FROM s WHERE s.member = a.member AND s.amount < 0
                        AND s.date <= a.at_day), 0) AS spent
  FROM asked a
)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, horizon_days, COUNT(*) AS credits,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS credit,
       CAST(SUM(GREATEST(0, LEAST(amount, p_first + amount - GREATEST(p_first, spent)))) AS DECIMAL(38,2)) AS unspent,
       CAST(SUM(GREATEST(0, LEAST(amount, p_first + amount - GREATEST(p_first, spent)))) AS DOUBLE)
         / CAST(SUM(amount) AS DOUBLE) AS unspent_share
FROM measured GROUP BY ALL
"""

