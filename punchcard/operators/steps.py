"""Single steps of the cleaning and feature jobs, each as a whole-table result.

Users inspect one step at a time when they tune a cleaning rule or check a
feature: the rows after orphan removal, the balance before attachment, the
gaps before the flags. Each function here returns that intermediate table
for the whole ledger.

Row-local steps (type exclusion, device recoding, voucher amounts, discount
ratio and flag) are plain projections and filters that stay inside one
whole-stage-codegen span. The window steps read the feature job's shared
window stage (:func:`punchcard.operators.features.feature_stage`), so they keep
its single exchange on ``member`` and its chunked handling of hot members;
each step only projects the columns it has at that point of the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.operators import cleaning, codes, discounts, features, hot, vouchers

# Columns each window step adds to the clean layout, in chain order.
BALANCE_COLUMNS = ["voucher_act", "voucher_red", "voucher_cumsum"]
ATTACHED_COLUMNS = BALANCE_COLUMNS
ACTIVATION_GAP_COLUMNS = ATTACHED_COLUMNS + ["delta_a"]
PURCHASE_GAP_COLUMNS = ACTIVATION_GAP_COLUMNS + ["delta_p"]
FLAG_COLUMNS = PURCHASE_GAP_COLUMNS + ["p_v_red", "p_v_miss", "p_v_empty"]


def scan_ledger(clean: DataFrame) -> DataFrame:
    """The clean ledger in its declared layout and types."""
    return clean.select(*S.CLEAN_COLUMNS)


def exclude_returns(raw: DataFrame) -> DataFrame:
    """Raw rows without exact 'Return' rows; rows with no type label stay."""
    return cleaning.exclude_types(raw)


def recode_devices(raw: DataFrame) -> DataFrame:
    """Raw rows with device labels merged ('Loyalty' to 'Payment', 'Financial Voucher' to 'Loyalty Voucher')."""
    return cleaning.recode_devices(raw)


def pseudonymize_members(raw: DataFrame) -> DataFrame:
    """Raw rows without exact 'Return' rows, each member replaced by the code of its first appearance.

    Codes are numbered over these rows, so every known member has one.
    """
    return codes.pseudonymize(cleaning.exclude_types(raw), codes.member_code_table(raw))


def split_voucher_amounts(clean: DataFrame) -> DataFrame:
    """Clean rows with voucher_act, voucher_red and voucher_all (by device and sign)."""
    return vouchers.split_voucher_amounts(clean.select(*S.CLEAN_COLUMNS))


def discount_ratio(clean: DataFrame) -> DataFrame:
    """Clean rows with gross_value and discount_pct (null at zero gross)."""
    return discounts.discount_ratio(clean.select(*S.CLEAN_COLUMNS))


def discount_flag(clean: DataFrame, threshold=S.DEFAULT_THRESHOLD) -> DataFrame:
    """Clean rows with p_discount, the exact decimal threshold test, on every row type."""
    return discounts.discount_flag(clean.select(*S.CLEAN_COLUMNS), threshold)


def drop_orphan_redemptions(clean: DataFrame) -> DataFrame:
    """Clean rows without redemptions that have no purchase by the member that day.

    A left join to the de-duplicated purchase days; adaptive execution sizes
    the join at run time and splits a skewed member-day partition.
    """
    return hot.drop_orphans_by_join(clean.select(*S.CLEAN_COLUMNS)).select(*S.CLEAN_COLUMNS)


def _stage(clean: DataFrame, hot_rows: int, chunk_rows: int) -> DataFrame:
    return features.feature_stage(clean, hot_rows, chunk_rows)


def voucher_balance(
    clean: DataFrame, top_up: str = "running_min", hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS
) -> DataFrame:
    """Rows after orphan removal, redemptions included, with the running balance.

    ``voucher_red`` is still each row's own spend here; attachment comes next.
    """
    if top_up not in vouchers.TOP_UP_RULES:
        raise ValueError(f"top_up must be one of {vouchers.TOP_UP_RULES}, got {top_up!r}")
    zero = F.lit(0).cast(S.MONEY)
    low = "_low_rm" if top_up == "running_min" else "_low_ma"
    return _stage(clean, hot_rows, chunk_rows).select(
        *S.CLEAN_COLUMNS,
        F.greatest("_a", zero).cast(S.MONEY).alias("voucher_act"),
        F.least("_a", zero).cast(S.MONEY).alias("voucher_red"),
        (F.col("_r") - F.least(low, zero)).cast(S.SUM_MONEY).alias("voucher_cumsum"),
    )


def _finished(clean: DataFrame, columns: list[str], hot_rows: int, chunk_rows: int) -> DataFrame:
    out = features.finish(_stage(clean, hot_rows, chunk_rows), S.DEFAULT_THRESHOLD)
    return features.prepared_columns(out).select(*S.CLEAN_COLUMNS, *columns)


def attach_redemptions(clean: DataFrame, hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS) -> DataFrame:
    """Non-redemption rows, each carrying the next row's voucher spend as voucher_red."""
    return _finished(clean, ATTACHED_COLUMNS, hot_rows, chunk_rows)


def activation_gap(clean: DataFrame, hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS) -> DataFrame:
    """Attached rows with delta_a, days from an activation to the next remaining row."""
    return _finished(clean, ACTIVATION_GAP_COLUMNS, hot_rows, chunk_rows)


def purchase_gap(clean: DataFrame, hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS) -> DataFrame:
    """Attached rows with delta_a and delta_p, days from a purchase to the next purchase."""
    return _finished(clean, PURCHASE_GAP_COLUMNS, hot_rows, chunk_rows)


def voucher_flags(clean: DataFrame, hot_rows: int = hot.HOT_ROWS, chunk_rows: int = hot.CHUNK_ROWS) -> DataFrame:
    """Attached rows with gaps and the three purchase voucher flags (no discount flag yet)."""
    return _finished(clean, FLAG_COLUMNS, hot_rows, chunk_rows)


# Reference SQL (DuckDB dialect) over the views ledger_raw and ledger_clean.
_CLEAN = "seq, member, date, trx_type, device, value, discount"

SCAN_LEDGER_SQL = f"SELECT {_CLEAN} FROM ledger_clean"

EXCLUDE_TYPES_SQL = "SELECT * FROM ledger_raw WHERE trx_type IS DISTINCT FROM 'Return'"

RECODE_DEVICES_SQL = """
SELECT seq, member, date, trx_type,
       CASE device WHEN 'Loyalty' THEN 'Payment' WHEN 'Financial Voucher' THEN 'Loyalty Voucher'
                   ELSE device END AS device,
       value, discount, loaded_at
FROM ledger_raw
"""

PSEUDONYMIZE_MEMBERS_SQL = f"""
WITH codes AS ({codes.MEMBER_CODE_TABLE_SQL})
SELECT r.seq, c.code AS member, r.date, r.trx_type, r.device, r.value, r.discount, r.loaded_at
FROM ledger_raw r LEFT JOIN codes c ON c.member = r.member
WHERE r.trx_type IS DISTINCT FROM 'Return'
"""

SPLIT_VOUCHER_AMOUNTS_SQL = f"""
SELECT {_CLEAN},
       CAST(CASE WHEN device = 'Loyalty Voucher' AND value > 0 THEN value ELSE 0 END AS DECIMAL(18,2)) AS voucher_act,
       CAST(CASE WHEN device = 'Loyalty Voucher' AND value < 0 THEN value ELSE 0 END AS DECIMAL(18,2)) AS voucher_red,
       CAST(CASE WHEN device = 'Loyalty Voucher' THEN value ELSE 0 END AS DECIMAL(18,2)) AS voucher_all
FROM ledger_clean
"""

DISCOUNT_RATIO_SQL = f"""
SELECT {_CLEAN}, value + discount AS gross_value,
       CASE WHEN value + discount = 0 THEN NULL
            ELSE CAST(discount AS DOUBLE) / CAST(value + discount AS DOUBLE) END AS discount_pct
FROM ledger_clean
"""

DISCOUNT_FLAG_SQL = f"""
SELECT {_CLEAN},
       COALESCE(CASE WHEN value + discount > 0 THEN discount >= 0.1 * (value + discount)
                     WHEN value + discount < 0 THEN discount <= 0.1 * (value + discount)
                     ELSE discount > 0 END, FALSE) AS p_discount
FROM ledger_clean
"""

DROP_ORPHAN_REDEMPTIONS_SQL = f"""
SELECT {_CLEAN} FROM ledger_clean c
WHERE c.trx_type <> 'Redemption'
   OR EXISTS (SELECT 1 FROM ledger_clean p
              WHERE p.member = c.member AND p.date = c.date AND p.trx_type = 'Purchase')
"""


def _balance_sql(low: str) -> str:
    return f"""
WITH kept AS ({DROP_ORPHAN_REDEMPTIONS_SQL}),
amounts AS (SELECT *, CASE WHEN device = 'Loyalty Voucher' THEN value ELSE 0 END AS a FROM kept),
running AS (
  SELECT *, SUM(a) OVER (PARTITION BY member ORDER BY date, trx_type, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
  FROM amounts
)
SELECT {_CLEAN},
       CAST(GREATEST(a, 0) AS DECIMAL(18,2)) AS voucher_act,
       CAST(LEAST(a, 0) AS DECIMAL(18,2)) AS voucher_red,
       CAST(r - LEAST(0, MIN({low}) OVER (PARTITION BY member)) AS DECIMAL(38,2)) AS voucher_cumsum
FROM running
"""


# Balance before attachment, never-negative top-up (lowest running sum).
VOUCHER_BALANCE_SQL = _balance_sql("r")

# Balance before attachment, min-amount top-up (largest single spend).
VOUCHER_BALANCE_MIN_AMOUNT_SQL = _balance_sql("a")


def _prefix_sql(columns: list[str]) -> str:
    return f"WITH f AS ({features.LEDGER_FEATURES_SQL}) SELECT {_CLEAN}, {', '.join(columns)} FROM f"


ATTACH_REDEMPTIONS_SQL = _prefix_sql(ATTACHED_COLUMNS)
ACTIVATION_GAP_SQL = _prefix_sql(ACTIVATION_GAP_COLUMNS)
PURCHASE_GAP_SQL = _prefix_sql(PURCHASE_GAP_COLUMNS)
VOUCHER_FLAGS_SQL = _prefix_sql(FLAG_COLUMNS)
