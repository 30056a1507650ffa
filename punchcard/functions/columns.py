"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from punchcard import schema as S

# Within a member, events are ordered by day, then by type label as text
# (Activation, Purchase, Redemption), then by seq to break exact ties.
MEMBER_ORDER = ("date", "trx_type", "seq")


def member_window(*partition: str) -> WindowSpec:
    """Window over one member (or one finer group) in member order."""
    cols = partition or ("member",)
    return Window.partitionBy(*cols).orderBy(*MEMBER_ORDER)


def running(spec: WindowSpec) -> WindowSpec:
    """Frame from the first row of the group to the current row."""
    return spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(spec: WindowSpec) -> WindowSpec:
    """Frame covering the whole group."""
    return spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def is_type(label: str) -> Column:
    return F.col("trx_type") == F.lit(label)


def is_voucher() -> Column:
    return F.col("device") == F.lit(S.LOYALTY_VOUCHER)


def voucher_amount() -> Column:
    """Signed voucher movement of a row: its value on voucher rows, else 0."""
    zero = F.lit(0).cast(S.MONEY)
    return F.when(is_voucher(), F.col("value")).otherwise(zero)


def as_threshold(threshold) -> Column:
    """Exact decimal literal of a threshold given as text, Decimal or float."""
    return F.lit(Decimal(str(threshold)))


def discount_reaches(value: Column, discount: Column, threshold) -> Column:
    """True when the discount is at least ``threshold`` of the gross price.

    The test is written without division so it is exact in decimals and
    defined at zero gross: ``discount / gross >= t`` becomes
    ``discount >= t * gross`` for a positive gross, flips for a negative gross,
    and at zero gross any positive discount counts (an infinite share).
    """
    gross = value + discount
    t = as_threshold(threshold)
    return (
        F.when(gross > 0, discount >= t * gross)
        .when(gross < 0, discount <= t * gross)
        .otherwise(discount > 0)
    )


def digits(n: Column) -> Column:
    """Number of decimal digits of a non-negative integer."""
    return F.length(n.cast("string"))


def padded_code(ordinal: Column, width: Column) -> Column:
    """Member code: ordinal left-padded with zeros to ``width - digits`` characters.

    The padding target is ``width - len(k)`` but never shorter than ``k``
    itself, so large ordinals are never truncated.
    """
    text = ordinal.cast("string")
    return F.lpad(text, F.greatest(width - F.length(text), F.length(text)), "0")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def coalesce_false(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))
