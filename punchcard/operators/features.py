"""The feature job: clean ledger in, prepared ledger out.

Steps, in order: drop orphan redemptions, split voucher amounts, running
balance with a top-up, attach each row's next voucher spend and drop
redemptions, activation and purchase gaps, voucher flags, discount flag.

Plan shape: every window is partitioned by ``member`` and ordered by
``(date, trx_type, seq)``, so the whole chain needs one hash exchange on
``member`` and reuses one sort; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.functions import columns as C
from punchcard.operators import discounts, hot, intervals, tasks, vouchers

OUTPUT_TYPES = {
    "voucher_act": S.MONEY,
    "voucher_red": S.MONEY,
    "voucher_cumsum": S.SUM_MONEY,
    "delta_a": "int",
    "delta_p": "int",
}


def prepared_exprs() -> list:
    """Columns of the prepared-ledger layout with their declared types."""
    cols = [F.col(c) for c in S.CLEAN_COLUMNS]
    cols += [F.col(c).cast(t).alias(c) for c, t in OUTPUT_TYPES.items()]
    cols += [F.col(c) for c in ("p_v_red", "p_v_miss", "p_v_empty", "p_discount")]
    return cols


def prepared_columns(df: DataFrame) -> DataFrame:
    """Project to the prepared-ledger layout with its declared types."""
    return df.select(*prepared_exprs())


def ledger_features(
    clean: DataFrame,
    threshold=S.DEFAULT_THRESHOLD,
    top_up: str = "running_min",
    activation_to: str = "next_row",
    hot_rows: int = hot.HOT_ROWS,
    chunk_rows: int = hot.CHUNK_ROWS,
) -> DataFrame:
    """Derive the prepared ledger from a clean ledger.

    ``top_up`` picks how each member's balance is raised (``running_min``
    keeps it non-negative; ``min_amount`` raises it by the largest single spend,
    as earlier prepared ledgers were computed).
    ``activation_to`` picks what delta_a measures to (``next_row`` as the job
    computes it, ``purchase`` as its documentation describes it). Members with
    more than ``hot_rows`` rows are processed in chunks of at most
    ``chunk_rows`` rows (see :mod:`punchcard.operators.hot`).
    """
    if top_up not in vouchers.TOP_UP_RULES:
        raise ValueError(f"top_up must be one of {vouchers.TOP_UP_RULES}, got {top_up!r}")
    if activation_to not in intervals.ACTIVATION_TARGETS:
        raise ValueError(f"activation_to must be one of {intervals.ACTIVATION_TARGETS}, got {activation_to!r}")
    stage = feature_stage(clean, hot_rows, chunk_rows)
    out = finish(stage, threshold, top_up=top_up, activation_to=activation_to)
    return prepared_columns(out)


def ledger_features_min_amount(clean: DataFrame, threshold=S.DEFAULT_THRESHOLD) -> DataFrame:
    """The feature job with the largest-single-spend top-up, which can leave negative balances."""
    return ledger_features(clean, threshold, top_up="min_amount")


STAGE_COLUMNS = S.CLEAN_COLUMNS + ["_a", "_lead_a", "_r", "_low_rm", "_low_ma", "_low_so_far", "_next_p_day", "_next_nr_day"]


def plain_stage(clean: DataFrame) -> DataFrame:
    """Per-row window results of the feature job, one window pass per member.

    Columns: the clean columns; ``_a`` (voucher movement), ``_lead_a`` (next
    row's movement), ``_r`` (running sum), ``_low_rm`` (member's lowest
    running sum), ``_low_ma`` (member's largest single spend), ``_low_so_far``
    (lowest running sum up to the row), and the days of the next purchase and
    of the next non-redemption row. Orphans are gone.
    Every window shares one partitioning and order, so this is one exchange
    and one sort.
    """
    w = C.member_window()
    kept = vouchers.drop_orphan_redemptions(clean.select(*S.CLEAN_COLUMNS))
    x = kept.withColumn("_a", C.voucher_amount())
    x = x.withColumns(
        {
            "_r": F.sum("_a").over(C.running(w)),
            "_lead_a": F.lead("_a").over(w),
            "_next_p_day": intervals.next_day_where(f"trx_type = '{S.PURCHASE}'"),
            "_next_nr_day": intervals.next_day_where(f"trx_type <> '{S.REDEMPTION}'"),
            "_low_ma": F.min("_a").over(C.whole(w)),
        }
    )
    lows = {"_low_rm": F.min("_r").over(C.whole(w)), "_low_so_far": F.min("_r").over(C.running(w))}
    x = x.withColumns(lows)
    return x.select(*STAGE_COLUMNS)


def feature_stage(clean: DataFrame, hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS) -> DataFrame:
    """Window results for all members: the plain pass, and chunked passes for hot members.

    The plain pass sorts each member's rows, in tasks of bounded size.
    """
    base = clean.select(*S.CLEAN_COLUMNS)
    rows = base.count()
    heavy = hot.hot_members(base, hot_rows)
    if heavy is None:
        return plain_stage(tasks.spread(base, rows, "member"))
    normal = tasks.spread(base.join(heavy, "member", "left_anti"), rows, "member")
    crowded = base.join(heavy, "member", "left_semi")
    return plain_stage(normal).unionByName(hot.chunked_stage(crowded, chunk_rows).select(*STAGE_COLUMNS))


def finish(stage: DataFrame, threshold, top_up: str = "running_min", activation_to: str = "next_row",
           keep_redemptions: bool = False) -> DataFrame:
    """Row-local completion of the feature job from the window results (no shuffle)."""
    zero = F.lit(0).cast(S.MONEY)
    low = "_low_rm" if top_up == "running_min" else "_low_ma"
    next_day = "_next_nr_day" if activation_to == "next_row" else "_next_p_day"
    x = stage.withColumns(
        {
            "voucher_act": F.greatest("_a", zero),
            "voucher_red": F.coalesce(F.least("_lead_a", zero), zero),
            "voucher_cumsum": (F.col("_r") - F.least(low, zero)).cast(S.SUM_MONEY),
            "delta_a": F.when(C.is_type(S.ACTIVATION), F.datediff(next_day, "date")),
            "delta_p": F.when(C.is_type(S.PURCHASE), F.datediff("_next_p_day", "date")),
        }
    )
    if not keep_redemptions:
        x = x.filter(~C.is_type(S.REDEMPTION))
    x = vouchers.voucher_flags(x)
    return discounts.discount_flag(x, threshold)


def feature_variants(clean: DataFrame, threshold=S.DEFAULT_THRESHOLD, hot_rows: int = hot.HOT_ROWS,
                     chunk_rows: int = hot.CHUNK_ROWS) -> DataFrame:
    """Prepared ledger with both top-up rules and both activation gaps in one pass.

    Columns are those of :func:`ledger_features` (running-minimum top-up,
    delta_a to the next row) plus ``voucher_cumsum_ma``, ``p_v_miss_ma`` and
    ``p_v_empty_ma`` under the min-amount top-up and ``delta_a_purchase``
    measured to the next purchase. Sharing one window pass lets reports compare
    the rules without joining two separately shuffled results.
    """
    zero = F.lit(0).cast(S.MONEY)
    stage = feature_stage(clean, hot_rows, chunk_rows)
    out = finish(stage, threshold)
    purchase = C.is_type(S.PURCHASE)
    cumsum_ma = (F.col("_r") - F.least("_low_ma", zero)).cast(S.SUM_MONEY)
    out = out.withColumns(
        {
            "voucher_cumsum_ma": cumsum_ma,
            "delta_a_purchase": F.when(C.is_type(S.ACTIVATION), F.datediff("_next_p_day", "date")).cast("int"),
        }
    ).withColumns(
        {
            "p_v_miss_ma": C.coalesce_false(
                purchase & (F.col("voucher_red") == 0) & (F.col("voucher_cumsum_ma") > 0)
            ),
            "p_v_empty_ma": C.coalesce_false(purchase & (F.col("voucher_cumsum_ma") == 0)),
        }
    )
    extra = ["voucher_cumsum_ma", "p_v_miss_ma", "p_v_empty_ma", "delta_a_purchase"]
    return out.select(*prepared_exprs(), *extra)


def known_balances(clean: DataFrame, hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS) -> DataFrame:
    """Purchases with the balance as known on the day: raised by the lowest point so far, not by later ones."""
    zero = F.lit(0).cast(S.MONEY)
    known = (F.col("_r") - F.least("_low_so_far", zero)).cast(S.SUM_MONEY).alias("known_balance")
    stage = feature_stage(clean, hot_rows, chunk_rows)
    return finish(stage, S.DEFAULT_THRESHOLD).filter(C.is_type(S.PURCHASE)).select(*prepared_exprs(), known)


def member_balances(clean: DataFrame, top_up: str = "running_min", hot_rows: int = hot.HOT_ROWS,
                    chunk_rows: int = hot.CHUNK_ROWS) -> DataFrame:
    """voucher_cumsum on every non-orphan row, redemptions included.

    The balance before attachment: what a member holds after each event.
    """
    stage = feature_stage(clean, hot_rows, chunk_rows)
    out = finish(stage, S.DEFAULT_THRESHOLD, top_up=top_up, keep_redemptions=True)
    return out.select(*S.CLEAN_COLUMNS, "voucher_cumsum")


def features_sql(low: str = "r", source: str = "ledger_clean", ctes: str = "") -> str:
    """Reference SQL of the prepared ledger over ``source``; ``low`` is ``r`` or ``a``.

    ``ctes`` may define ``source`` as a common table expression.
    """
    prefix = f"{ctes}," if ctes else ""
    return f"""
WITH {prefix} kept AS (
  SELECT c.seq, c.member, c.date, c.trx_type, c.device, c.value, c.discount
  FROM {source} c
  WHERE c.trx_type <> 'Redemption'
     OR EXISTS (SELECT 1 FROM {source} p
                WHERE p.member = c.member AND p.date = c.date AND p.trx_type = 'Purchase')
),
amounts AS (
  SELECT *, CASE WHEN device = 'Loyalty Voucher' THEN value ELSE 0 END AS a FROM kept
),
running AS (
  SELECT *,
         SUM(a) OVER (PARTITION BY member ORDER BY date, trx_type, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r,
         LEAD(a) OVER (PARTITION BY member ORDER BY date, trx_type, seq) AS next_a
  FROM amounts
),
balanced AS (
  SELECT *, r - LEAST(0, MIN({low}) OVER (PARTITION BY member)) AS cumsum FROM running
),
remaining AS (
  SELECT *,
         LEAD(date) OVER (PARTITION BY member ORDER BY date, trx_type, seq) AS next_row_day
  FROM balanced WHERE trx_type <> 'Redemption'
),
purchases AS (
  SELECT seq, LEAD(date) OVER (PARTITION BY member ORDER BY date, seq) AS next_purchase_day
  FROM kept WHERE trx_type = 'Purchase'
)
SELECT x.seq, x.member, x.date, x.trx_type, x.device, x.value, x.discount,
       CAST(GREATEST(x.a, 0) AS DECIMAL(18,2)) AS voucher_act,
       CAST(COALESCE(LEAST(x.next_a, 0), 0) AS DECIMAL(18,2)) AS voucher_red,
       CAST(x.cumsum AS DECIMAL(38,2)) AS voucher_cumsum,
       CAST(CASE WHEN x.trx_type = 'Activation' THEN x.next_row_day - x.date END AS INTEGER) AS delta_a,
       CAST(CASE WHEN x.trx_type = 'Purchase' THEN p.next_purchase_day - x.date END AS INTEGER) AS delta_p,
       x.trx_type = 'Purchase' AND COALESCE(LEAST(x.next_a, 0), 0) < 0 AS p_v_red,
       x.trx_type = 'Purchase' AND COALESCE(LEAST(x.next_a, 0), 0) = 0 AND x.cumsum > 0 AS p_v_miss,
       x.trx_type = 'Purchase' AND x.cumsum = 0 AS p_v_empty,
       CASE WHEN x.value + x.discount > 0 THEN x.discount >= 0.1 * (x.value + x.discount)
            WHEN x.value + x.discount < 0 THEN x.discount <= 0.1 * (x.value + x.discount)
            ELSE x.discount > 0 END AS p_discount
FROM remaining x LEFT JOIN purchases p ON p.seq = x.seq
"""


# Reference SQL (DuckDB dialect) over a view ``ledger_clean``: the prepared
# ledger with the never-negative top-up, written with EXISTS and a
# purchases-only LEAD instead of the running windows used above.
LEDGER_FEATURES_SQL = features_sql("r")

# The same with the min-amount top-up: the member's largest single spend.
LEDGER_FEATURES_MIN_AMOUNT_SQL = features_sql("a")

# delta_a measured to the next purchase (same day counts) instead of the next row.
ACTIVATION_GAP_TO_PURCHASE_SQL = f"""
WITH f AS ({features_sql("r")})
SELECT f.seq, f.member, f.date,
       CAST((SELECT MIN(p.date) FROM ledger_clean p
             WHERE p.member = f.member AND p.trx_type = 'Purchase' AND p.date >= f.date)
            - f.date AS INTEGER) AS delta_a
FROM f WHERE f.trx_type = 'Activation'
"""
