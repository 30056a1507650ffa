"""Reusable column expressions."""

from punchcard.functions.columns import (
    MEMBER_ORDER,
    coalesce_false,
    digits,
    discount_reaches,
    is_type,
    is_voucher,
    member_window,
    month_start,
    padded_code,
    running,
    voucher_amount,
    whole,
)

__all__ = [
    "MEMBER_ORDER",
    "coalesce_false",
    "digits",
    "discount_reaches",
    "is_type",
    "is_voucher",
    "member_window",
    "month_start",
    "padded_code",
    "running",
    "voucher_amount",
    "whole",
]
