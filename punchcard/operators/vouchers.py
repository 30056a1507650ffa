"""Voucher steps of the feature job: orphans, amounts, balance, attachment, flags.

Each step is a ``DataFrame -> DataFrame`` transform over a ledger in the clean
layout. Every window is partitioned by ``member`` alone and ordered by
``(date, trx_type, seq)``, so a chain of steps plans into one hash exchange on
``member`` and one sort; later windows reuse that partitioning and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.functions import columns as C

TOP_UP_RULES = ("running_min", "min_amount")


def flag_orphans(df: DataFrame, col: str = "is_orphan") -> DataFrame:
    """Mark redemptions with no purchase by the same member on the same day.

    In member order every purchase of a day precedes that day's redemptions,
    so a redemption is attached to a purchase exactly when the latest purchase
    day seen so far equals its own day. This is a running maximum in the same
    window as the later steps, so it costs no extra shuffle or sort.
    """
    w = C.running(C.member_window())
    last_purchase_day = F.max(F.when(C.is_type(S.PURCHASE), F.col("date"))).over(w)
    orphan = C.is_type(S.REDEMPTION) & ~C.coalesce_false(last_purchase_day == F.col("date"))
    return df.withColumn(col, C.coalesce_false(orphan))


def purchase_days(df: DataFrame) -> DataFrame:
    """One row per member and day with at least one purchase (map-side de-duplicated)."""
    return df.filter(C.is_type(S.PURCHASE)).select("member", "date").distinct()


def orphan_redemptions(df: DataFrame) -> DataFrame:
    """Redemptions without a purchase by that member on that day, columns unchanged.

    An anti join against the member's purchase days: the purchase side is
    de-duplicated map-side first, and adaptive execution splits the partition
    of a hot member-day instead of sending it to one task.
    """
    redemptions = df.filter(C.is_type(S.REDEMPTION))
    return redemptions.join(purchase_days(df), ["member", "date"], "left_anti").select(*df.columns)


def drop_orphan_redemptions(df: DataFrame) -> DataFrame:
    """Remove orphan redemptions; repeated valid rows all stay."""
    return flag_orphans(df, "_orphan").filter(~F.col("_orphan")).drop("_orphan")


def split_voucher_amounts(df: DataFrame) -> DataFrame:
    """Add voucher_act (credit), voucher_red (spend) and voucher_all (either).

    Uses device and sign only: a voucher row with a positive value is credit,
    a negative value is spend, whatever its transaction type says.
    """
    zero = F.lit(0).cast(S.MONEY)
    a = C.voucher_amount()
    return df.withColumns(
        {
            "voucher_act": F.greatest(a, zero),
            "voucher_red": F.least(a, zero),
            "voucher_all": a,
        }
    )


def voucher_balance(df: DataFrame, top_up: str = "running_min") -> DataFrame:
    """Running voucher balance per member, raised by one constant per member.

    ``running_min`` raises the running sum so its lowest point is zero (never
    negative). ``min_amount`` raises it by the member's largest single voucher
    spend, which can leave negative balances or add credit. Drops voucher_all.
    """
    if top_up not in TOP_UP_RULES:
        raise ValueError(f"top_up must be one of {TOP_UP_RULES}, got {top_up!r}")
    w = C.member_window()
    zero = F.lit(0).cast(S.MONEY)
    out = df.withColumn("_r", F.sum("voucher_all").over(C.running(w)))
    if top_up == "running_min":
        low = F.min("_r").over(C.whole(w))
    else:
        low = F.min("voucher_all").over(C.whole(w))
    out = out.withColumn("voucher_cumsum", (F.col("_r") - F.least(low, zero)).cast(S.SUM_MONEY))
    return out.drop("_r", "voucher_all")


def attach_redemptions(df: DataFrame) -> DataFrame:
    """Move each row's next-row voucher spend onto it, then drop Redemption rows.

    The last row of a member gets 0. Attachment is positional: with several
    purchases on a day only the last gets the day's first redemption.
    """
    zero = F.lit(0).cast(S.MONEY)
    nxt = F.lead("voucher_red").over(C.member_window())
    out = df.withColumn("voucher_red", F.coalesce(nxt, zero).cast(S.MONEY))
    return out.filter(~C.is_type(S.REDEMPTION))


def voucher_flags(df: DataFrame) -> DataFrame:
    """Three independent purchase flags from attached spend and balance."""
    purchase = C.is_type(S.PURCHASE)
    return df.withColumns(
        {
            "p_v_red": C.coalesce_false(purchase & (F.col("voucher_red") < 0)),
            "p_v_miss": C.coalesce_false(
                purchase & (F.col("voucher_red") == 0) & (F.col("voucher_cumsum") > 0)
            ),
            "p_v_empty": C.coalesce_false(purchase & (F.col("voucher_cumsum") == 0)),
        }
    )


def unattached_redemptions(df: DataFrame) -> DataFrame:
    """Remaining redemptions whose previous row in member order is also a redemption.

    Their amount lowers the balance but lands on no output row. Within a day
    purchases precede redemptions, so on a member-day with a purchase every
    redemption but the first (smallest seq) follows another redemption. That
    needs one aggregate per member-day, not a window over the whole member.
    """
    redemptions = df.filter(C.is_type(S.REDEMPTION))
    firsts = redemptions.groupBy("member", "date").agg(F.min("seq").alias("_first_seq"))
    attached_days = firsts.join(purchase_days(df), ["member", "date"], "left_semi")
    return (
        redemptions.join(attached_days, ["member", "date"])
        .filter(F.col("seq") != F.col("_first_seq"))
        .select("seq", "member", "date", "value")
    )
