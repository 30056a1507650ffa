"""Discount depth and the discount flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.functions import columns as C


def discount_ratio(df: DataFrame) -> DataFrame:
    """gross_value = value + discount; discount_pct = discount / gross_value, null at zero gross."""
    gross = F.col("value") + F.col("discount")
    return df.withColumn("gross_value", gross).withColumn(
        "discount_pct",
        F.try_divide(F.col("discount").cast("double"), F.col("gross_value").cast("double")),
    )


def discount_flag(df: DataFrame, threshold=S.DEFAULT_THRESHOLD) -> DataFrame:
    """p_discount on every row: the discount reaches ``threshold`` of the gross price.

    Computed exactly in decimals (see :func:`punchcard.functions.columns.discount_reaches`);
    drops the helper columns of :func:`discount_ratio` when present.
    """
    flag = C.coalesce_false(C.discount_reaches(F.col("value"), F.col("discount"), threshold))
    return df.withColumn("p_discount", flag).drop("gross_value", "discount_pct")


def discount_bucket(value: str = "value", discount: str = "discount"):
    """Tenths of gross price given away: floor(10 * discount / gross), capped at 10.

    Computed in whole cents with integer division, so a discount of exactly
    10% lands in bucket 1 with no rounding. A negative discount gives -1;
    null when gross <= 0.
    """
    cents_d = f"CAST({discount} * 100 AS BIGINT)"
    cents_g = f"CAST(({value} + {discount}) * 100 AS BIGINT)"
    return F.expr(
        f"CASE WHEN {value} + {discount} <= 0 THEN NULL "
        f"WHEN {discount} < 0 THEN -1 "
        f"ELSE CAST(least(({cents_d} * 10) div {cents_g}, 10) AS INT) END"
    )
