"""Reports over the prepared ledger: rollups, rankings, audits and control totals.

Inputs are prepared ledgers from :mod:`punchcard.operators.features`; the
reports themselves are aggregations (map-side combined) or small top-k
selections, so none adds a second shuffle of the full ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.functions import columns as C
from punchcard.operators import changes, cleaning, codes, corrections, features, hot, profiling, tasks, vouchers

CHECK_RULES = [
    "null_cells", "orphans_left", "negative_balance", "redemptions_left",
    "activation_gap_missing", "purchase_gap_nulls", "flag_count",
]


def member_order_key():
    """Struct that sorts rows in member order, for max_by over a member's rows."""
    return F.struct("date", "trx_type", "seq")


def member_feature_rollup(prepared: DataFrame) -> DataFrame:
    """Per member: activity, voucher behaviour, discounts, final balance, mean purchase gap."""
    purchase = C.is_type(S.PURCHASE)
    zero = F.lit(0).cast(S.SUM_MONEY)
    return prepared.groupBy("member").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(purchase).alias("purchases"),
        F.count_if(C.is_type(S.ACTIVATION)).alias("activations"),
        F.count_if("p_v_red").alias("p_v_red"),
        F.count_if("p_v_miss").alias("p_v_miss"),
        F.count_if("p_v_empty").alias("p_v_empty"),
        F.count_if("p_discount").alias("p_discount"),
        F.coalesce(F.sum(F.when(purchase, F.col("value"))).cast(S.SUM_MONEY), zero).alias(
            "purchase_value"
        ),
        F.max_by("voucher_cumsum", member_order_key()).cast(S.SUM_MONEY).alias("final_balance"),
        F.avg("delta_p").cast("double").alias("mean_delta_p"),
    )


def monthly_voucher_usage(prepared: DataFrame) -> DataFrame:
    """Per month of purchases: flag counts, redeemed amount and miss rate."""
    monthly = (
        prepared.filter(C.is_type(S.PURCHASE))
        .groupBy(C.month_start(F.col("date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_if("p_v_red").alias("p_v_red"),
            F.count_if("p_v_miss").alias("p_v_miss"),
            F.count_if("p_v_empty").alias("p_v_empty"),
            (-F.sum("voucher_red")).cast(S.SUM_MONEY).alias("redeemed"),
        )
    )
    engaged = F.col("p_v_red") + F.col("p_v_miss")
    return monthly.withColumn(
        "miss_rate", F.when(engaged > 0, F.col("p_v_miss") / engaged).cast("double")
    )


def top_missed_voucher_members(prepared: DataFrame, n: int = 100) -> DataFrame:
    """Members with most purchases that left available voucher credit unused."""
    counts = (
        prepared.groupBy("member")
        .agg(
            F.count_if("p_v_miss").alias("missed"),
            F.count_if(C.is_type(S.PURCHASE)).alias("purchases"),
        )
        .filter(F.col("missed") > 0)
    )
    ranked = profiling.rank_top(counts, [F.col("missed").desc(), F.col("member").asc()], n)
    return ranked.select("rank", "member", "missed", "purchases")


def member_gap_stats(prepared: DataFrame) -> DataFrame:
    """Count, min, max, mean and median of each member's purchase gaps.

    The median is Spark's exact percentile, which keeps a count per distinct
    value; gaps are whole days, so its state stays small even for a hot member.
    """
    gaps = prepared.filter(F.col("delta_p").isNotNull())
    return gaps.groupBy("member").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min("delta_p").cast("int").alias("min_gap"),
        F.max("delta_p").cast("int").alias("max_gap"),
        F.avg("delta_p").cast("double").alias("mean_gap"),
        F.percentile(F.col("delta_p"), F.lit(0.5)).cast("double").alias("median_gap"),
    )


def negative_balance_audit(prepared_min_amount: DataFrame) -> DataFrame:
    """Members whose balance goes negative under the min-amount top-up."""
    negative = F.col("voucher_cumsum") < 0
    return (
        prepared_min_amount.groupBy("member")
        .agg(
            F.count_if(negative).alias("negative_rows"),
            F.min("voucher_cumsum").cast(S.SUM_MONEY).alias("lowest_balance"),
            F.min(F.when(negative, F.col("date"))).alias("first_negative_date"),
        )
        .filter(F.col("negative_rows") > 0)
    )


def top_up_rule_diff(variants: DataFrame) -> DataFrame:
    """Rows where the two top-up rules disagree on balance or voucher flags."""
    differs = (
        (F.col("voucher_cumsum") != F.col("voucher_cumsum_ma"))
        | (F.col("p_v_miss") != F.col("p_v_miss_ma"))
        | (F.col("p_v_empty") != F.col("p_v_empty_ma"))
    )
    return variants.filter(differs).select(
        "seq",
        "member",
        "trx_type",
        F.col("voucher_cumsum").alias("cumsum_rm"),
        F.col("voucher_cumsum_ma").alias("cumsum_ma"),
        F.col("p_v_miss").alias("p_v_miss_rm"),
        F.col("p_v_empty").alias("p_v_empty_rm"),
        "p_v_miss_ma",
        "p_v_empty_ma",
    )


def activation_gap_rule_diff(variants: DataFrame) -> DataFrame:
    """Activations whose gap to the next row and gap to the next purchase differ."""
    return variants.filter(
        C.is_type(S.ACTIVATION) & ~F.col("delta_a").eqNullSafe(F.col("delta_a_purchase"))
    ).select(
        "seq",
        "member",
        "date",
        F.col("delta_a").alias("delta_next_row"),
        F.col("delta_a_purchase").alias("delta_to_purchase"),
    )


def activation_gap_to_purchase(variants: DataFrame) -> DataFrame:
    """delta_a of every activation measured to the member's next purchase."""
    return variants.filter(C.is_type(S.ACTIVATION)).select(
        "seq", "member", "date", F.col("delta_a_purchase").alias("delta_a")
    )


def feature_control_totals(clean: DataFrame, variants: DataFrame) -> DataFrame:
    """One row of regression totals of the prepared ledger under both top-up rules."""
    totals = variants.agg(
        F.count(F.lit(1)).alias("prepared_rows"),
        F.count_if("p_v_red").alias("p_v_red"),
        F.count_if("p_v_miss").alias("p_v_miss"),
        F.count_if("p_v_empty").alias("p_v_empty"),
        F.count_if("p_discount").alias("p_discount"),
        F.sum("delta_a").cast("bigint").alias("sum_delta_a"),
        F.sum("delta_p").cast("bigint").alias("sum_delta_p"),
        F.count_if("p_v_miss_ma").alias("ma_p_v_miss"),
        F.count_if("p_v_empty_ma").alias("ma_p_v_empty"),
        F.count_if(F.col("voucher_cumsum_ma") < 0).alias("ma_negative"),
    )
    orphans = vouchers.orphan_redemptions(clean).agg(F.count(F.lit(1)).alias("orphans"))
    row = profiling.single_row([totals, orphans])
    order = [
        "prepared_rows", "orphans", "p_v_red", "p_v_miss", "p_v_empty", "p_discount",
        "sum_delta_a", "sum_delta_p", "ma_p_v_miss", "ma_p_v_empty", "ma_negative",
    ]
    return row.select(*order)


def check_ledger(clean: DataFrame, variants: DataFrame) -> DataFrame:
    """Violations of the ledger invariants per rule under both top-up rules (14 rows).

    Rules: null_cells (clean rows with a null), orphans_left (redemptions without
    a purchase that day among the rows the balance is computed from),
    negative_balance, redemptions_left, activation_gap_missing (activations
    ending a history), purchase_gap_nulls (buyers without exactly one open
    purchase gap) and flag_count (purchases without exactly one voucher flag).
    """
    any_null = F.lit(False)
    for c in S.CLEAN_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    nulls = clean.agg(F.count_if(any_null).alias("null_cells"))
    purchase = C.is_type(S.PURCHASE)

    member_days = features.member_balances(clean).groupBy("member", "date").agg(
        F.count_if(purchase).alias("purchases"), F.count_if(C.is_type(S.REDEMPTION)).alias("redemptions")
    )
    orphans = member_days.agg(F.sum(F.when(F.col("purchases") == 0, F.col("redemptions"))).alias("orphans_left"))

    def wrong_flags(miss: str, empty: str):
        n = F.col("p_v_red").cast("int") + F.col(miss).cast("int") + F.col(empty).cast("int")
        return F.count_if(purchase & (n != 1))

    counts = {
        "rm_negative_balance": F.count_if(F.col("voucher_cumsum") < 0),
        "ma_negative_balance": F.count_if(F.col("voucher_cumsum_ma") < 0),
        "redemptions_left": F.count_if(C.is_type(S.REDEMPTION)),
        "activation_gap_missing": F.count_if(C.is_type(S.ACTIVATION) & F.col("delta_a").isNull()),
        "rm_flag_count": wrong_flags("p_v_miss", "p_v_empty"),
        "ma_flag_count": wrong_flags("p_v_miss_ma", "p_v_empty_ma"),
    }
    members = variants.groupBy("member").agg(
        F.count_if(purchase).alias("purchases"),
        F.count_if(purchase & F.col("delta_p").isNull()).alias("open_gaps"),
        *[n.alias(name) for name, n in counts.items()],
    )
    rows = members.agg(
        F.count_if((F.col("purchases") > 0) & (F.col("open_gaps") != 1)).alias("purchase_gap_nulls"),
        *[F.sum(name).alias(name) for name in counts],
    )
    found = [
        F.struct(
            F.lit(top_up).alias("top_up"),
            F.lit(rule).alias("rule"),
            F.coalesce(F.col(f"{prefix}{rule}" if f"{prefix}{rule}" in counts else rule), F.lit(0))
            .cast("bigint")
            .alias("violations"),
        )
        for top_up, prefix in (("running_min", "rm_"), ("min_amount", "ma_"))
        for rule in CHECK_RULES
    ]
    return profiling.single_row([nulls, orphans, rows]).select(F.inline(F.array(*found)))


def monthly_closing_balances(clean: DataFrame) -> DataFrame:
    """Each member's balance after its last row of every month in which it has one."""
    return (
        features.member_balances(clean)
        .groupBy("member", C.month_start(F.col("date")).alias("month"))
        .agg(F.max_by("voucher_cumsum", member_order_key()).alias("_close"))
    )


def month_end_balances(clean: DataFrame) -> DataFrame:
    """Each member's balance at every month end from its first month to the ledger's last.

    Monthly closing balances are one aggregate per member-month; the month
    grid per member is bounded by the calendar (one row per month), and gaps
    are filled forward with a window over that small grid.
    """
    last_day = clean.agg(F.max("date").alias("d")).first()["d"]
    monthly = monthly_closing_balances(clean)
    starts = monthly.groupBy("member").agg(F.min("month").alias("_first"))
    grid = starts.select(
        "member",
        F.explode(
            F.sequence(F.col("_first"), C.month_start(F.lit(last_day)), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    filled = grid.join(monthly, ["member", "month"], "left").withColumn(
        "balance",
        F.last("_close", ignorenulls=True).over(
            Window.partitionBy("member").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return filled.select("member", "month", F.col("balance").cast(S.SUM_MONEY).alias("balance"))


def voucher_liability_by_month(clean: DataFrame) -> DataFrame:
    """Members with credit and total outstanding credit at each month end.

    Adds up by month how members' balances changed since their previous month
    with rows, and then over the months, so members without rows in a month
    cost nothing.
    """
    zero = F.lit(0).cast(S.SUM_MONEY)
    before = F.coalesce(F.lag("_close").over(Window.partitionBy("member").orderBy("month")), zero)
    moves = monthly_closing_balances(clean).select(
        "month",
        (F.col("_close") - before).alias("credit"),
        ((F.col("_close") > 0).cast("int") - (before > 0).cast("int")).alias("holders"),
    )
    by_month = moves.groupBy("month").agg(F.sum("credit").alias("credit"), F.sum("holders").alias("holders"))
    last_day = clean.agg(F.max("date").alias("d")).first()["d"]
    months = by_month.agg(F.min("month").alias("first")).select(
        F.explode(F.sequence("first", C.month_start(F.lit(last_day)), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    so_far = C.running(Window.orderBy("month"))  # one row a month
    return months.join(by_month, "month", "left").select(
        "month",
        F.sum("holders").over(so_far).alias("members_with_credit"),
        F.sum("credit").over(so_far).cast(S.SUM_MONEY).alias("liability"),
    )


def member_lifetime_value(clean: DataFrame) -> DataFrame:
    """Per member: purchases, spend, discount and voucher credit used, in total and per month with purchases.

    Redemptions on days without a purchase by the member don't count as used
    credit. Totals build up by day, month and member, so a busy member's rows
    are combined before they meet. Days and months are added up where a
    member's rows of one month lie, in tasks of bounded size.
    """
    purchase, redemption = C.is_type(S.PURCHASE), C.is_type(S.REDEMPTION)
    spent = -F.least(C.voucher_amount(), F.lit(0).cast(S.MONEY))

    def total(value, when=None):
        value = value if when is None else F.when(when, value)
        return F.coalesce(F.sum(value), F.lit(0)).cast(S.SUM_MONEY)

    rows = clean.withColumn("month", C.month_start(F.col("date")))
    days = tasks.spread(rows, clean.count(), "member", "month").groupBy("member", "month", "date").agg(
        F.count_if(purchase).alias("purchases"),
        total(F.col("value"), purchase).alias("spend"),
        total(F.col("discount"), purchase).alias("discount"),
        total(spent, ~redemption).alias("used"),
        total(spent, redemption).alias("redeemed"),
    )
    used = F.col("used") + F.when(F.col("purchases") > 0, F.col("redeemed")).otherwise(0)
    months = days.groupBy("member", "month").agg(
        F.sum("purchases").alias("purchases"),
        total(F.col("spend")).alias("spend"),
        total(F.col("discount")).alias("discount"),
        total(used).alias("credit_used"),
    )
    amounts = ["spend", "discount", "credit_used"]
    members = months.groupBy("member").agg(
        F.sum("purchases").alias("purchases"),
        *[total(F.col(c)).alias(c) for c in amounts],
        F.count_if(F.col("purchases") > 0).alias("active_months"),
    )
    active = F.when(F.col("active_months") > 0, F.col("active_months"))
    return members.select("*", *[(F.col(c).cast("double") / active).alias(f"{c}_per_month") for c in amounts])


def purchase_gap_quantiles(prepared: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of purchase gaps from a mergeable sketch, with exact n."""
    gaps = prepared.filter(F.col("delta_p").isNotNull())
    agg = gaps.agg(
        F.percentile_approx("delta_p", list(qs), accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        F.posexplode("_q").alias("_i", "gap"), "n"
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("gap").cast("int").alias("gap"),
        "n",
    )


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows and distinct members surviving each stage from raw export to prepared ledger."""
    checked = cleaning.validate(raw)
    valid = F.col("valid")
    no_return = valid & ~C.coalesce_false(C.is_type(S.RETURN))

    def survivors(rows: DataFrame, stages: dict) -> DataFrame:
        """Rows and known members per stage, from one row of counts per member."""
        members = rows.groupBy("member").agg(*[F.count_if(kept).alias(f"_{n}") for n, kept in stages.items()])
        known = F.col("member").isNotNull()
        return members.agg(
            *[F.coalesce(F.sum(f"_{n}"), F.lit(0)).alias(f"rows_{n}") for n in stages],
            *[F.count_if(known & (F.col(f"_{n}") > 0)).alias(f"members_{n}") for n in stages],
        )

    early = survivors(checked, {1: F.lit(True), 2: valid, 3: no_return})
    kept = hot.drop_orphans_by_join(checked.filter(no_return).select(*S.CLEAN_COLUMNS))
    late = survivors(kept, {4: F.lit(True), 5: C.coalesce_false(~C.is_type(S.REDEMPTION))})
    wide = profiling.single_row([early, late])
    stages = ["raw", "valid", "no_returns", "no_orphans", "prepared"]
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).cast("int").alias("stage_no"),
                        F.lit(name).alias("stage"),
                        F.col(f"rows_{i + 1}").cast("bigint").alias("rows"),
                        F.col(f"members_{i + 1}").cast("bigint").alias("members"),
                    )
                    for i, name in enumerate(stages)
                ]
            )
        ).alias("s")
    ).select("s.*")


def check_pseudonyms(raw: DataFrame, clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Per raw member: rows, rows carrying its code in ``clean`` and row mismatches.

    Raw rows (exact 'Return' removed) and clean rows meet in a full outer join
    on seq; a row mismatches when either side is missing or date, trx_type,
    value or discount differ (null equals null only).
    """
    kept = cleaning.exclude_types(raw).filter(F.col("member").isNotNull())
    left = kept.select(
        "seq",
        F.col("member").alias("_member"),
        *[F.col(c).alias(f"_r_{c}") for c in ("date", "trx_type", "value", "discount")],
    )
    right = clean.select(
        F.col("seq").alias("_cseq"),
        F.col("member").alias("_code"),
        *[F.col(c).alias(f"_c_{c}") for c in ("date", "trx_type", "value", "discount")],
    )
    pairs = left.join(right, left["seq"] == right["_cseq"], "full_outer")
    same = F.lit(True)
    for c in ("date", "trx_type", "value", "discount"):
        same = same & F.col(f"_r_{c}").eqNullSafe(F.col(f"_c_{c}"))
    lookup = codes.select(F.col("member").alias("_owner"), F.col("code").alias("_owner_code"))
    owned = pairs.join(lookup, pairs["_code"] == lookup["_owner_code"], "left").withColumn(
        "member_key", F.coalesce("_member", "_owner")
    )
    mismatch = F.col("seq").isNull() | F.col("_cseq").isNull() | ~same
    mismatches = (
        owned.filter(mismatch & F.col("member_key").isNotNull())
        .groupBy(F.col("member_key").alias("member"))
        .agg(F.count(F.lit(1)).alias("mismatches"))
    )
    rows = kept.groupBy("member").agg(F.count(F.lit(1)).alias("rows"))
    coded = (
        clean.groupBy(F.col("member").alias("code"))
        .agg(F.count(F.lit(1)).alias("coded_rows"))
        .join(codes.select("member", "code"), "code")
        .select("member", "coded_rows")
    )
    zero = F.lit(0).cast("bigint")
    return (
        rows.join(codes.select("member", "code"), "member", "left")
        .join(coded, "member", "left")
        .join(mismatches, "member", "left")
        .select(
            "member",
            "code",
            "rows",
            F.coalesce("coded_rows", zero).alias("coded_rows"),
            F.coalesce("mismatches", zero).alias("mismatches"),
        )
    )


# Reference SQL (DuckDB dialect) over views named as the tables. ``prepared``
# and ``prepared_ma`` are the feature job's output under each top-up rule.
_PREPARED = f"prepared AS ({features.LEDGER_FEATURES_SQL})"
_PREPARED_MA = f"prepared_ma AS ({features.LEDGER_FEATURES_MIN_AMOUNT_SQL})"

MEMBER_FEATURE_ROLLUP_SQL = f"""
WITH {_PREPARED}
SELECT member, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE trx_type = 'Purchase') AS purchases,
       COUNT(*) FILTER (WHERE trx_type = 'Activation') AS activations,
       COUNT(*) FILTER (WHERE p_v_red) AS p_v_red, COUNT(*) FILTER (WHERE p_v_miss) AS p_v_miss,
       COUNT(*) FILTER (WHERE p_v_empty) AS p_v_empty, COUNT(*) FILTER (WHERE p_discount) AS p_discount,
       CAST(COALESCE(SUM(value) FILTER (WHERE trx_type = 'Purchase'), 0) AS DECIMAL(38,2)) AS purchase_value,
       CAST(arg_max(voucher_cumsum, (date, trx_type, seq)) AS DECIMAL(38,2)) AS final_balance,
       CAST(AVG(delta_p) AS DOUBLE) AS mean_delta_p
FROM prepared GROUP BY member
"""

MONTHLY_VOUCHER_USAGE_SQL = f"""
WITH {_PREPARED}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS purchases,
       COUNT(*) FILTER (WHERE p_v_red) AS p_v_red, COUNT(*) FILTER (WHERE p_v_miss) AS p_v_miss,
       COUNT(*) FILTER (WHERE p_v_empty) AS p_v_empty,
       CAST(-SUM(voucher_red) AS DECIMAL(38,2)) AS redeemed,
       CASE WHEN COUNT(*) FILTER (WHERE p_v_red OR p_v_miss) > 0
            THEN COUNT(*) FILTER (WHERE p_v_miss) / COUNT(*) FILTER (WHERE p_v_red OR p_v_miss) END AS miss_rate
FROM prepared WHERE trx_type = 'Purchase' GROUP BY 1
"""

TOP_MISSED_VOUCHER_MEMBERS_SQL = f"""
WITH {_PREPARED}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY missed DESC, member ASC) AS INTEGER) AS rank, member, missed, purchases
FROM (SELECT member, COUNT(*) FILTER (WHERE p_v_miss) AS missed,
             COUNT(*) FILTER (WHERE trx_type = 'Purchase') AS purchases
      FROM prepared GROUP BY member HAVING COUNT(*) FILTER (WHERE p_v_miss) > 0)
ORDER BY rank LIMIT 100
"""

MEMBER_GAP_STATS_SQL = f"""
WITH {_PREPARED}
SELECT member, COUNT(*) AS gaps, CAST(MIN(delta_p) AS INTEGER) AS min_gap,
       CAST(MAX(delta_p) AS INTEGER) AS max_gap, CAST(AVG(delta_p) AS DOUBLE) AS mean_gap,
       CAST(quantile_cont(delta_p, 0.5) AS DOUBLE) AS median_gap
FROM prepared WHERE delta_p IS NOT NULL GROUP BY member
"""

NEGATIVE_BALANCE_AUDIT_SQL = f"""
WITH {_PREPARED_MA}
SELECT member, COUNT(*) FILTER (WHERE voucher_cumsum < 0) AS negative_rows,
       CAST(MIN(voucher_cumsum) AS DECIMAL(38,2)) AS lowest_balance,
       MIN(date) FILTER (WHERE voucher_cumsum < 0) AS first_negative_date
FROM prepared_ma GROUP BY member HAVING COUNT(*) FILTER (WHERE voucher_cumsum < 0) > 0
"""

TOP_UP_RULE_DIFF_SQL = f"""
WITH {_PREPARED}, {_PREPARED_MA}
SELECT rm.seq, rm.member, rm.trx_type, rm.voucher_cumsum AS cumsum_rm, ma.voucher_cumsum AS cumsum_ma,
       rm.p_v_miss AS p_v_miss_rm, rm.p_v_empty AS p_v_empty_rm,
       ma.p_v_miss AS p_v_miss_ma, ma.p_v_empty AS p_v_empty_ma
FROM prepared rm JOIN prepared_ma ma ON ma.seq = rm.seq
WHERE rm.voucher_cumsum <> ma.voucher_cumsum OR rm.p_v_miss <> ma.p_v_miss OR rm.p_v_empty <> ma.p_v_empty
"""

ACTIVATION_GAP_RULE_DIFF_SQL = f"""
WITH {_PREPARED}, to_purchase AS ({features.ACTIVATION_GAP_TO_PURCHASE_SQL})
SELECT p.seq, p.member, p.date, p.delta_a AS delta_next_row, t.delta_a AS delta_to_purchase
FROM prepared p JOIN to_purchase t ON t.seq = p.seq
WHERE p.delta_a IS DISTINCT FROM t.delta_a
"""

FEATURE_CONTROL_TOTALS_SQL = f"""
WITH {_PREPARED}, {_PREPARED_MA}
SELECT (SELECT COUNT(*) FROM prepared) AS prepared_rows,
       (SELECT COUNT(*) FROM ledger_clean c WHERE c.trx_type = 'Redemption' AND NOT EXISTS (
          SELECT 1 FROM ledger_clean p WHERE p.member = c.member AND p.date = c.date
            AND p.trx_type = 'Purchase')) AS orphans,
       (SELECT COUNT(*) FILTER (WHERE p_v_red) FROM prepared) AS p_v_red,
       (SELECT COUNT(*) FILTER (WHERE p_v_miss) FROM prepared) AS p_v_miss,
       (SELECT COUNT(*) FILTER (WHERE p_v_empty) FROM prepared) AS p_v_empty,
       (SELECT COUNT(*) FILTER (WHERE p_discount) FROM prepared) AS p_discount,
       (SELECT CAST(SUM(delta_a) AS BIGINT) FROM prepared) AS sum_delta_a,
       (SELECT CAST(SUM(delta_p) AS BIGINT) FROM prepared) AS sum_delta_p,
       (SELECT COUNT(*) FILTER (WHERE p_v_miss) FROM prepared_ma) AS ma_p_v_miss,
       (SELECT COUNT(*) FILTER (WHERE p_v_empty) FROM prepared_ma) AS ma_p_v_empty,
       (SELECT COUNT(*) FILTER (WHERE voucher_cumsum < 0) FROM prepared_ma) AS ma_negative
"""


def _check_sql(table: str, top_up: str) -> str:
    return f"""
SELECT '{top_up}' AS top_up, 'null_cells' AS rule,
       (SELECT COUNT(*) FROM ledger_clean WHERE seq IS NULL OR member IS NULL OR date IS NULL
          OR trx_type IS NULL OR device IS NULL OR value IS NULL OR discount IS NULL) AS violations
UNION ALL SELECT '{top_up}', 'orphans_left', CAST(0 AS BIGINT)
UNION ALL SELECT '{top_up}', 'negative_balance', (SELECT COUNT(*) FROM {table} WHERE voucher_cumsum < 0)
UNION ALL SELECT '{top_up}', 'redemptions_left', (SELECT COUNT(*) FROM {table} WHERE trx_type = 'Redemption')
UNION ALL SELECT '{top_up}', 'activation_gap_missing',
       (SELECT COUNT(*) FROM {table} WHERE trx_type = 'Activation' AND delta_a IS NULL)
UNION ALL SELECT '{top_up}', 'purchase_gap_nulls', (SELECT COUNT(*) FROM (
       SELECT member FROM {table} WHERE trx_type = 'Purchase' GROUP BY member
       HAVING COUNT(*) FILTER (WHERE delta_p IS NULL) <> 1))
UNION ALL SELECT '{top_up}', 'flag_count', (SELECT COUNT(*) FROM {table} WHERE trx_type = 'Purchase'
       AND CAST(p_v_red AS INT) + CAST(p_v_miss AS INT) + CAST(p_v_empty AS INT) <> 1)
"""


CHECK_LEDGER_SQL = f"""
WITH {_PREPARED}, {_PREPARED_MA}
{_check_sql("prepared", "running_min")}
UNION ALL
{_check_sql("prepared_ma", "min_amount")}
"""

_BALANCES = """
balances AS (
  SELECT member, date, trx_type, seq,
         r - LEAST(0, MIN(r) OVER (PARTITION BY member)) AS balance
  FROM (SELECT *, SUM(CASE WHEN device = 'Loyalty Voucher' THEN value ELSE 0 END)
                  OVER (PARTITION BY member ORDER BY date, trx_type, seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
        FROM ledger_clean c
        WHERE c.trx_type <> 'Redemption' OR EXISTS (
          SELECT 1 FROM ledger_clean p WHERE p.member = c.member AND p.date = c.date
            AND p.trx_type = 'Purchase'))
)"""

VOUCHER_BALANCE_MONTH_END_SQL = f"""
WITH {_BALANCES},
months AS (
  SELECT b.member, CAST(m.month AS DATE) AS month
  FROM (SELECT member, MIN(date) AS first_day FROM balances GROUP BY member) b,
       LATERAL (SELECT UNNEST(generate_series(date_trunc('month', b.first_day),
                date_trunc('month', (SELECT MAX(date) FROM ledger_clean)), INTERVAL 1 MONTH)) AS month) m
)
SELECT m.member, m.month,
       CAST((SELECT arg_max(b.balance, (b.date, b.trx_type, b.seq)) FROM balances b
             WHERE b.member = m.member AND b.date < m.month + INTERVAL 1 MONTH) AS DECIMAL(38,2)) AS balance
FROM months m
"""

VOUCHER_LIABILITY_BY_MONTH_SQL = f"""
SELECT month, COUNT(*) FILTER (WHERE balance > 0) AS members_with_credit,
       CAST(SUM(balance) AS DECIMAL(38,2)) AS liability
FROM ({VOUCHER_BALANCE_MONTH_END_SQL}) GROUP BY month
"""

MEMBER_LIFETIME_VALUE_SQL = """
WITH used AS (
  SELECT member, -SUM(value) AS used FROM ledger_clean c
  WHERE device = 'Loyalty Voucher' AND value < 0 AND (trx_type <> 'Redemption' OR EXISTS (
    SELECT 1 FROM ledger_clean p WHERE p.member = c.member AND p.date = c.date AND p.trx_type = 'Purchase'))
  GROUP BY member
),
totals AS (
  SELECT member, COUNT(*) FILTER (WHERE trx_type = 'Purchase') AS purchases,
         COALESCE(SUM(value) FILTER (WHERE trx_type = 'Purchase'), 0) AS spend,
         COALESCE(SUM(discount) FILTER (WHERE trx_type = 'Purchase'), 0) AS discount,
         COUNT(DISTINCT date_trunc('month', date)) FILTER (WHERE trx_type = 'Purchase') AS active_months
  FROM ledger_clean GROUP BY member
)
SELECT t.member, purchases, spend, discount, COALESCE(used, 0) AS credit_used, active_months,
       CAST(spend AS DOUBLE) / NULLIF(active_months, 0) AS spend_per_month,
       CAST(discount AS DOUBLE) / NULLIF(active_months, 0) AS discount_per_month,
       CAST(COALESCE(used, 0) AS DOUBLE) / NULLIF(active_months, 0) AS credit_used_per_month
FROM totals t LEFT JOIN used u ON u.member = t.member
"""

ORPHAN_REDEMPTIONS_SQL = """
SELECT * FROM ledger_clean c WHERE c.trx_type = 'Redemption' AND NOT EXISTS (
  SELECT 1 FROM ledger_clean p WHERE p.member = c.member AND p.date = c.date AND p.trx_type = 'Purchase')
"""

UNATTACHED_REDEMPTIONS_SQL = f"""
SELECT seq, member, date, value FROM (
  SELECT *, LAG(trx_type) OVER (PARTITION BY member ORDER BY date, trx_type, seq) AS prev_type
  FROM ledger_clean WHERE seq NOT IN (SELECT seq FROM ({ORPHAN_REDEMPTIONS_SQL})))
WHERE trx_type = 'Redemption' AND prev_type = 'Redemption'
"""

MEMBER_FEATURES_SQL = f"""
WITH {_PREPARED}
SELECT * FROM prepared WHERE member = (
  SELECT member FROM ledger_clean GROUP BY member ORDER BY COUNT(*) DESC, member ASC LIMIT 1)
"""

_VALID = """
valid AS (
  SELECT * FROM ledger_raw
  WHERE member IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL AND discount IS NOT NULL
    AND trx_type IN ('Activation', 'Purchase', 'Redemption', 'Return')
    AND device IN ('Payment', 'Loyalty', 'Financial Voucher', 'Loyalty Voucher')
)"""


def _clean_of(source: str) -> str:
    return f"""
codes AS (
  SELECT member, lpad(CAST(k AS VARCHAR), CAST(greatest(w - length(CAST(k AS VARCHAR)), length(CAST(k AS VARCHAR))) AS INTEGER), '0') AS code
  FROM (SELECT member, ROW_NUMBER() OVER (ORDER BY first_seq) AS k,
               length(CAST(COUNT(*) OVER () AS VARCHAR)) AS w
        FROM (SELECT member, MIN(seq) AS first_seq FROM {source}
              WHERE trx_type <> 'Return' GROUP BY member))
),
coded AS (
  SELECT r.seq, c.code AS member, r.date, r.trx_type,
         CASE r.device WHEN 'Loyalty' THEN 'Payment' WHEN 'Financial Voucher' THEN 'Loyalty Voucher'
                       ELSE r.device END AS device, r.value, r.discount
  FROM {source} r JOIN codes c ON c.member = r.member WHERE r.trx_type <> 'Return'
)"""


RAW_TO_PREPARED_SQL = features.features_sql("r", "coded", _VALID + "," + _clean_of("valid"))

REFRESH_PREPARED_AFTER_CHANGES_SQL = features.features_sql(
    "r",
    "coded",
    f"merged AS ({changes.MERGE_LEDGER_CHANGES_SQL}),"
    + _VALID.replace("FROM ledger_raw", "FROM merged")
    + ","
    + _clean_of("valid"),
)

REFRESH_FEATURES_AFTER_CORRECTIONS_SQL = features.features_sql(
    "r",
    "fixed",
    f"fixed AS (SELECT seq, member, date, trx_type, device, value, discount FROM ({corrections.APPLY_LEDGER_CORRECTIONS_SQL}))",
)

CLEANING_FUNNEL_SQL = f"""
WITH {_VALID},
no_returns AS (SELECT * FROM valid WHERE trx_type <> 'Return'),
no_orphans AS (
  SELECT * FROM no_returns c WHERE c.trx_type <> 'Redemption' OR EXISTS (
    SELECT 1 FROM no_returns p WHERE p.member = c.member AND p.date = c.date AND p.trx_type = 'Purchase'))
SELECT 1 AS stage_no, 'raw' AS stage, COUNT(*) AS rows, COUNT(DISTINCT member) AS members FROM ledger_raw
UNION ALL SELECT 2, 'valid', COUNT(*), COUNT(DISTINCT member) FROM valid
UNION ALL SELECT 3, 'no_returns', COUNT(*), COUNT(DISTINCT member) FROM no_returns
UNION ALL SELECT 4, 'no_orphans', COUNT(*), COUNT(DISTINCT member) FROM no_orphans
UNION ALL SELECT 5, 'prepared', COUNT(*), COUNT(DISTINCT member) FROM no_orphans WHERE trx_type <> 'Redemption'
"""

CHECK_PSEUDONYMS_SQL = f"""
WITH codes AS ({codes.MEMBER_CODE_TABLE_SQL}),
kept AS (SELECT * FROM ledger_raw WHERE member IS NOT NULL AND trx_type IS DISTINCT FROM 'Return')
SELECT k.member, c.code, COUNT(*) AS rows, COUNT(*) AS coded_rows, CAST(0 AS BIGINT) AS mismatches
FROM kept k JOIN codes c ON c.member = k.member GROUP BY k.member, c.code
"""
