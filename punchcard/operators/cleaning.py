"""Validation and cleaning of the raw till export.

Validation checks each raw row against the ledger schema and exact labels and
gives the first failing rule as its reason. Cleaning removes returns and merges
device labels; pseudonymisation (in :mod:`punchcard.operators.codes`) then
replaces card numbers by codes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.functions import columns as C

def validation_rules():
    """(reason, failing condition) pairs in the order they are tested."""
    return (
        ("missing_member", F.col("member").isNull()),
        ("missing_date", F.col("date").isNull()),
        ("missing_value", F.col("value").isNull()),
        ("missing_discount", F.col("discount").isNull()),
        ("bad_trx_type", ~C.coalesce_false(F.col("trx_type").isin(*S.TRX_TYPES))),
        ("bad_device", ~C.coalesce_false(F.col("device").isin(*S.DEVICES))),
    )


def rejection_reason():
    """First validation rule a raw row fails, or null for a valid row."""
    expr = F.lit(None).cast("string")
    for name, failed in reversed(validation_rules()):
        expr = F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def validate(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reason`` (first failed rule) and ``valid`` (no reason)."""
    return raw.withColumn("reason", rejection_reason()).withColumn(
        "valid", F.col("reason").isNull()
    )


def validation_report(raw: DataFrame) -> DataFrame:
    """One row per raw row: seq, valid, reason."""
    return validate(raw).select("seq", "valid", "reason")


def valid_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that pass validation, columns unchanged."""
    return validate(raw).filter("valid").drop("valid", "reason")


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that fail validation, with their reason."""
    return validate(raw).filter(~F.col("valid")).drop("valid")


def exclude_types(df: DataFrame, types: Iterable[str] = (S.RETURN,)) -> DataFrame:
    """Remove rows whose trx_type is exactly one of ``types``; null labels stay."""
    return df.filter(~C.coalesce_false(F.col("trx_type").isin(*types)))


def recode_devices(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Whole-value relabelling of device; other labels (and nulls) pass unchanged."""
    mapping = mapping or S.DEVICE_RECODING
    expr = F.col("device")
    for old, new in mapping.items():
        expr = F.when(F.col("device") == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn("device", expr)


def canonical_label(col: str, labels: Iterable[str]):
    """The exact label equal to ``col`` after trimming, collapsing spaces and ignoring case."""
    folded = F.lower(F.trim(F.regexp_replace(F.col(col), r"\s+", " ")))
    expr = F.lit(None).cast("string")
    for label in labels:
        expr = F.when(folded == F.lit(label.lower()), F.lit(label)).otherwise(expr)
    return expr


def label_variants(raw: DataFrame) -> DataFrame:
    """Non-exact raw labels of trx_type and device, with the exact label they resemble."""
    parts = []
    for column, labels in (("trx_type", S.TRX_TYPES), ("device", S.DEVICES)):
        parts.append(
            raw.filter(F.col(column).isNotNull() & ~F.col(column).isin(*labels))
            .groupBy(F.col(column).alias("label"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(column).alias("column_name"),
                "label",
                canonical_label("label", labels).alias("canonical"),
                "rows",
            )
        )
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB dialect) over the view ledger_raw.
VALIDATE_RAW_LEDGER_SQL = """
SELECT seq, reason IS NULL AS valid, reason FROM (
  SELECT seq, CASE
    WHEN member IS NULL THEN 'missing_member'
    WHEN date IS NULL THEN 'missing_date'
    WHEN value IS NULL THEN 'missing_value'
    WHEN discount IS NULL THEN 'missing_discount'
    WHEN trx_type IS NULL OR trx_type NOT IN ('Activation', 'Purchase', 'Redemption', 'Return') THEN 'bad_trx_type'
    WHEN device IS NULL OR device NOT IN ('Payment', 'Loyalty', 'Financial Voucher', 'Loyalty Voucher') THEN 'bad_device'
  END AS reason FROM ledger_raw)
"""

LABEL_VARIANTS_SQL = """
WITH labels AS (
  SELECT 'trx_type' AS column_name, trx_type AS label FROM ledger_raw
  WHERE trx_type IS NOT NULL AND trx_type NOT IN ('Activation', 'Purchase', 'Redemption', 'Return')
  UNION ALL
  SELECT 'device', device FROM ledger_raw
  WHERE device IS NOT NULL AND device NOT IN ('Payment', 'Loyalty', 'Financial Voucher', 'Loyalty Voucher')
),
exact(column_name, canonical) AS (VALUES
  ('trx_type', 'Activation'), ('trx_type', 'Purchase'), ('trx_type', 'Redemption'), ('trx_type', 'Return'),
  ('device', 'Payment'), ('device', 'Loyalty'), ('device', 'Financial Voucher'), ('device', 'Loyalty Voucher'))
SELECT l.column_name, l.label, e.canonical, COUNT(*) AS rows
FROM labels l LEFT JOIN exact e ON e.column_name = l.column_name
  AND lower(e.canonical) = lower(trim(regexp_replace(l.label, '\\s+', ' ', 'g')))
GROUP BY ALL
"""
