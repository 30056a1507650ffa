"""What purchases tell: their history, how soon the next one follows, who buys most, and how many will come."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.functions import columns as C
from punchcard.operators import features, hot
from punchcard.session import checkpoint_root

# Buckets between quantiles in which the values of a measure are put in order.
ORDER_BUCKETS = 1000
SCORES = 5

FORECAST_DAYS = 90
# Days of average behaviour that a member's own rate is mixed with; the likeliest of them is taken.
PRIOR_DAYS = (15, 30, 60, 120, 240, 480, 960, 1920)
# A member's silence, in multiples of its usual gap, at which the share of those still buying is measured anew.
SILENCES = (0.5, 1.0, 1.5, 2.0, 3.0, 5.0, 8.0)


def purchase_history_features(
    clean: DataFrame, threshold=S.DEFAULT_THRESHOLD, hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS
) -> DataFrame:
    """Each purchase with what was known of its member just then, and what followed.

    Later rows change only the two targets ``redeems`` and ``next_gap``. The
    member's rows are windowed once for the ledger's features and, in the same
    partitioning and order, once for the totals before each row.
    """
    purchase = C.is_type(S.PURCHASE)
    zero = F.lit(0).cast(S.SUM_MONEY)
    known = features.finish(features.feature_stage(clean, hot_rows, chunk_rows), threshold, keep_redemptions=True)
    counted = {
        "purchases_before": purchase.cast("bigint"),
        "spend_before": F.when(purchase, F.col("value")),
        "discounted_before": (purchase & F.col("p_discount")).cast("bigint"),
        "redemptions_before": C.is_type(S.REDEMPTION).cast("bigint"),
    }
    latest = {
        "_purchase": F.when(purchase, F.col("date")),
        "_activation": F.when(C.is_type(S.ACTIVATION), F.col("date")),
    }
    before = hot.member_totals_before(known, counted, latest, hot.hot_members(clean, hot_rows), chunk_rows)
    return before.filter(purchase).select(
        "seq",
        "member",
        "date",
        "purchases_before",
        F.col("spend_before").cast(S.SUM_MONEY).alias("spend_before"),
        "discounted_before",
        "redemptions_before",
        F.datediff("date", "_purchase").alias("days_since_purchase"),
        F.datediff("date", "_activation").alias("days_since_activation"),
        (F.col("_r") - F.least("_low_so_far", zero)).cast(S.SUM_MONEY).alias("balance"),
        F.col("p_v_red").alias("redeems"),
        F.col("delta_p").cast("int").alias("next_gap"),
    )


def repurchase_curve(clean: DataFrame, prepared: DataFrame) -> DataFrame:
    """Kaplan-Meier share of purchases not yet followed by another, by voucher state and days.

    A purchase without a follower counts as at risk until the ledger's last
    day. Purchases are added up by state and days first, so the windows hold at
    most one row per day of the ledger.
    """
    last_day = clean.agg(F.max("date")).first()[0]
    state = F.when(F.col("p_v_red"), "redeemed").when(F.col("p_v_miss"), "missed").otherwise("empty")
    times = prepared.filter(C.is_type(S.PURCHASE)).select(
        state.alias("state"),
        F.coalesce("delta_p", F.datediff(F.lit(last_day), "date")).alias("days"),
        F.col("delta_p").isNotNull().cast("bigint").alias("back"),
    )
    totals = times.groupBy("state", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("back").alias("returned"))
    by_days = Window.partitionBy("state").orderBy("days")
    from_here = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        totals.withColumn("at_risk", F.sum("n").over(from_here))
        .filter("returned > 0")
        .withColumn("away", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far))
        .select("state", "days", "at_risk", "returned", "away")
    )


def values_at(df: DataFrame, column: str, places: list[int]) -> list:
    """Values of ``column`` at the given places, from 1, of its ascending order; exact, also with many ties.

    Equal values are added up first. The different values are spread over
    ``ORDER_BUCKETS`` buckets between quantiles, the buckets' sizes tell which
    of them hold the places, and only those are put in order.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).withColumn("_double", F.col(column).cast("double"))
    shares = [k / ORDER_BUCKETS for k in range(1, ORDER_BUCKETS)]
    cuts = counts.approxQuantile("_double", shares, 1 / (4 * ORDER_BUCKETS))
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="_double", outputCol="_bucket").transform(counts)
    sizes = bucketed.groupBy("_bucket").agg(F.sum("_n").alias("n")).orderBy("_bucket").collect()
    before, offsets = 0, {}
    for row in sizes:
        if any(before < place <= before + row.n for place in places):
            offsets[row["_bucket"]] = before
        before += row.n
    offset = F.coalesce(*[F.when(F.col("_bucket") == b, F.lit(n).cast("bigint")) for b, n in offsets.items()])
    w = Window.partitionBy("_bucket").orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    through = bucketed.filter(F.col("_bucket").isin(*offsets)).withColumn("_through", offset + F.sum("_n").over(w))
    held = F.array(*[F.lit(p).cast("bigint") for p in places])
    found = through.withColumn("_held", F.filter(held, lambda p: (p <= F.col("_through")) & (p > F.col("_through") - F.col("_n"))))
    by_place = {p: row[column] for row in found.filter("size(_held) > 0").select(column, "_held").collect() for p in row["_held"]}
    return [by_place[p] for p in places]


def fifth_scores(members: DataFrame, column: str, total: int) -> Column:
    """1 + floor(5 * b / total) with b the number of members whose ``column`` is smaller.

    That number reaches k fifths exactly where the value lies above the one at
    place ceil(k * total / 5), so four values settle everybody's score.
    """
    limits = values_at(members, column, [-(-k * total // SCORES) for k in range(1, SCORES)])
    above = [(F.col(column) > F.lit(limit)).cast("int") for limit in limits]
    return sum(above, F.lit(1)).cast("int")


def member_rfm_scores(clean: DataFrame) -> DataFrame:
    """Scores of every buyer from 1 to 5 for how recently, how often and for how much it bought."""
    checkpoint_root(clean.sparkSession)
    last_day = clean.agg(F.max("date")).first()[0]
    members = (
        clean.filter(C.is_type(S.PURCHASE))
        .groupBy("member")
        .agg(
            F.datediff(F.lit(last_day), F.max("date")).alias("recency_days"),
            F.count(F.lit(1)).alias("purchases"),
            F.sum("value").cast(S.SUM_MONEY).alias("spend"),
        )
        # The later a purchase, the better: its distance is counted from below.
        .withColumn("_recent", -F.col("recency_days"))
        .checkpoint()
    )
    total = members.count()
    named = {"r_score": "_recent", "f_score": "purchases", "m_score": "spend"}
    scores = {name: fifth_scores(members, column, total) if total else F.lit(1) for name, column in named.items()}
    return members.withColumns(scores).select("member", "recency_days", "purchases", "spend", *named)


def _history(day: Column, end: Column, name: str) -> list[Column]:
    """Purchases, first and last day of a member until ``end``."""
    known = day <= end
    return [
        F.count(F.when(known, 1)).alias(f"n_{name}"),
        F.min(F.when(known, day)).alias(f"first_{name}"),
        F.max(F.when(known, day)).alias(f"last_{name}"),
    ]


def _expected(name: str, end: Column, rate: float, prior: float) -> Column:
    """Purchases in the next ``FORECAST_DAYS`` of a member that keeps on buying.

    Purchases after the first one follow a Poisson law whose rate varies among
    members by a gamma law with the given mean, worth ``prior`` days of history.
    """
    days = F.datediff(end, F.col(f"first_{name}"))
    return FORECAST_DAYS * (rate * prior + F.col(f"n_{name}") - 1) / (prior + days)


def _silence(name: str, end: Column) -> Column:
    """Number of the class of a member's silence: days without a purchase over its usual gap."""
    usual = F.greatest(F.datediff(f"last_{name}", f"first_{name}") / F.greatest(F.col(f"n_{name}") - 1, F.lit(1)), F.lit(7))
    silence = F.datediff(end, F.col(f"last_{name}")) / usual
    return F.when(F.col(f"n_{name}") == 1, -1).otherwise(sum(((silence > s).cast("int") for s in SILENCES), F.lit(0)))


def _forecast(members: DataFrame, now: str, end: Column, past: str, past_end: Column) -> Column:
    """Forecast as of ``now``, fitted to what members known in the ``past`` bought since.

    Nothing later than ``now`` is read. The fit brings back a few sums: a mean
    rate, the likelihood of each prior, and per class of silence how much was
    bought against what was expected.
    """
    later = F.col(f"n_{now}") - F.col(f"n_{past}")
    known = members.filter(F.col(f"n_{past}") > 0)
    days = F.datediff(past_end, F.col(f"first_{past}"))
    sums = known.agg(F.sum(F.col(f"n_{past}") - 1), F.sum(days)).first()
    if not sums[1]:
        own = members.agg(F.sum(F.col(f"n_{now}") - 1), F.sum(F.datediff(end, F.col(f"first_{now}")))).first()
        return F.when(F.col(f"n_{now}") > 0, _expected(now, end, (own[0] or 0) / max(own[1] or 0, 1), PRIOR_DAYS[-1]))
    rate = max(sums[0] / sums[1], 1e-6)
    expected = {prior: _expected(past, past_end, rate, prior) for prior in PRIOR_DAYS}
    likely = known.agg(*[F.sum(later * F.log(e) - e).alias(str(prior)) for prior, e in expected.items()]).first()
    prior = max(PRIOR_DAYS, key=lambda p: likely[str(p)])
    classes = known.groupBy(_silence(past, past_end).alias("silence")).agg(
        F.sum(later).alias("bought"), F.sum(expected[prior]).alias("expected")
    )
    # One member's worth of the average keeps small classes near it.
    share = {r.silence: (r.bought + 1) / (r.expected + 1) for r in classes.collect()}
    still = F.coalesce(*[F.when(_silence(now, end) == k, F.lit(float(v))) for k, v in share.items()], F.lit(1.0))
    return F.when(F.col(f"n_{now}") > 0, still * _expected(now, end, rate, prior))


def member_purchase_forecast(clean: DataFrame) -> DataFrame:
    """Expected purchases of each member in the 90 days after the ledger's last day, with a backtest.

    ``backtest`` is the same forecast for the last 90 days, from earlier rows
    alone, and ``actual`` what was bought in them. Members are totalled once,
    with their purchases until three days, 90 days apart.
    """
    checkpoint_root(clean.sparkSession)
    last_day = clean.agg(F.max("date")).first()[0]
    ends = {name: F.date_sub(F.lit(last_day), back * FORECAST_DAYS) for back, name in enumerate(("now", "before", "earlier"))}
    bought = clean.filter(C.is_type(S.PURCHASE))
    members = bought.groupBy("member").agg(*[c for name, end in ends.items() for c in _history(F.col("date"), end, name)]).checkpoint()
    return members.select(
        "member",
        _forecast(members, "now", ends["now"], "before", ends["before"]).alias("forecast"),
        _forecast(members, "before", ends["before"], "earlier", ends["earlier"]).alias("backtest"),
        (F.col("n_now") - F.col("n_before")).alias("actual"),
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Mean squared error of the backtest beside that of giving everybody the mean, in one row."""
    tested = forecasts.filter("backtest IS NOT NULL")
    return tested.agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(F.pow(F.col("backtest") - F.col("actual"), 2)).alias("forecast_error"),
        F.var_pop("actual").alias("mean_error"),
    )


# Reference SQL (DuckDB dialect) over the view ledger_clean.
PURCHASE_HISTORY_FEATURES_SQL = f"""
WITH kept AS (
  SELECT *, CASE WHEN device = 'Loyalty Voucher' THEN value ELSE 0 END AS a FROM ledger_clean c
  WHERE trx_type <> 'Redemption' OR EXISTS (
    SELECT 1 FROM ledger_clean p WHERE p.member = c.member AND p.date = c.date AND p.trx_type = 'Purchase')
),
summed AS (
  SELECT *, SUM(a) OVER (PARTITION BY member ORDER BY date, trx_type, seq) AS r FROM kept
),
marked AS (
  SELECT s.*, f.p_discount, f.p_v_red, f.delta_p FROM summed s LEFT JOIN ({features.LEDGER_FEATURES_SQL}) f ON f.seq = s.seq
)
SELECT seq, member, date, purchases_before, spend_before, discounted_before, redemptions_before,
       date - last_purchase AS days_since_purchase, date - last_activation AS days_since_activation,
       r - least(0, low) AS balance, p_v_red AS redeems, delta_p AS next_gap
FROM (
  SELECT *,
    COUNT(*) FILTER (trx_type = 'Purchase') OVER earlier AS purchases_before,
    COALESCE(SUM(value) FILTER (trx_type = 'Purchase') OVER earlier, 0) AS spend_before,
    COUNT(*) FILTER (trx_type = 'Purchase' AND p_discount) OVER earlier AS discounted_before,
    COUNT(*) FILTER (trx_type = 'Redemption') OVER earlier AS redemptions_before,
    MAX(date) FILTER (trx_type = 'Purchase') OVER earlier AS last_purchase,
    MAX(date) FILTER (trx_type = 'Activation') OVER earlier AS last_activation,
    MIN(r) OVER (PARTITION BY member ORDER BY date, trx_type, seq) AS low
  FROM marked
  WINDOW earlier AS (PARTITION BY member ORDER BY date, trx_type, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) WHERE trx_type = 'Purchase'
"""

REPURCHASE_CURVE_SQL = f"""
WITH bought AS (
  SELECT CASE WHEN p_v_red THEN 'redeemed' WHEN p_v_miss THEN 'missed' ELSE 'empty' END AS state, delta_p,
         COALESCE(delta_p, (SELECT MAX(date) FROM ledger_clean) - date) AS days
  FROM ({features.LEDGER_FEATURES_SQL}) WHERE trx_type = 'Purchase'
),
steps AS (SELECT DISTINCT state, delta_p AS days FROM bought WHERE delta_p IS NOT NULL),
counted AS (
  SELECT s.state, s.days, COUNT(*) AS at_risk, COUNT(*) FILTER (b.delta_p = s.days) AS returned
  FROM steps s JOIN bought b ON b.state = s.state AND b.days >= s.days GROUP BY ALL
)
SELECT state, days, at_risk, returned,
       (SELECT PRODUCT(1 - e.returned / e.at_risk) FROM counted e WHERE e.state = c.state AND e.days <= c.days) AS away
FROM counted c
"""

MEMBER_RFM_SCORES_SQL = """
WITH m AS (
  SELECT member, CAST((SELECT MAX(date) FROM ledger_clean) - MAX(date) AS INTEGER) AS recency_days,
         COUNT(*) AS purchases, SUM(value) AS spend
  FROM ledger_clean WHERE trx_type = 'Purchase' GROUP BY member
)
SELECT member, recency_days, purchases, spend,
       1 + 5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS r_score,
       1 + 5 * (RANK() OVER (ORDER BY purchases) - 1) // COUNT(*) OVER () AS f_score,
       1 + 5 * (RANK() OVER (ORDER BY spend) - 1) // COUNT(*) OVER () AS m_score
FROM m
"""
