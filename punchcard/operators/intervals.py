"""Day gaps of the feature job: activation to next row, purchase to next purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.functions import columns as C

ACTIVATION_TARGETS = ("next_row", "purchase")


def next_day_where(condition: str):
    """Day of the member's next row (in member order) satisfying a SQL ``condition``."""
    return F.expr(
        f"lead(CASE WHEN {condition} THEN date END) IGNORE NULLS "
        "OVER (PARTITION BY member ORDER BY date, trx_type, seq)"
    )


def next_purchase_day():
    """Day of the member's next Purchase row after the current one, in member order."""
    return F.expr(
        "lead(CASE WHEN trx_type = 'Purchase' THEN date END) IGNORE NULLS "
        "OVER (PARTITION BY member ORDER BY date, trx_type, seq)"
    )


def activation_gap(df: DataFrame, to: str = "next_row") -> DataFrame:
    """delta_a: days from an activation to the member's next row (or next purchase).

    ``next_row`` measures to the next remaining row of any type, as the feature
    job does; ``purchase`` measures to the next purchase, as its documentation
    describes. Null on other types and when nothing follows.
    """
    if to not in ACTIVATION_TARGETS:
        raise ValueError(f"to must be one of {ACTIVATION_TARGETS}, got {to!r}")
    if to == "next_row":
        nxt = F.lead("date").over(C.member_window())
    else:
        nxt = next_purchase_day()
    gap = F.when(C.is_type(S.ACTIVATION), F.datediff(nxt, F.col("date")))
    return df.withColumn("delta_a", gap.cast("int"))


def purchase_gap(df: DataFrame) -> DataFrame:
    """delta_p: days from a purchase to the member's next purchase; 0 on the same day."""
    gap = F.when(C.is_type(S.PURCHASE), F.datediff(next_purchase_day(), F.col("date")))
    return df.withColumn("delta_p", gap.cast("int"))
