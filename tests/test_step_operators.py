"""The step operators chained in the feature job's order equal the fused job."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import assert_same_rows
from ledgers import EDGES, GOLDEN, clean_frame
from punchcard import schema as S
from punchcard.operators import discounts, features, intervals, steps, vouchers
from punchcard.sources import read_clean, table_path


def _chained(clean, top_up):
    kept = vouchers.drop_orphan_redemptions(clean)
    amounts = vouchers.split_voucher_amounts(kept)
    balanced = vouchers.voucher_balance(amounts, top_up)
    gapped = intervals.purchase_gap(balanced)
    attached = intervals.activation_gap(vouchers.attach_redemptions(gapped), "next_row")
    flagged = vouchers.voucher_flags(attached)
    return features.prepared_columns(discounts.discount_flag(discounts.discount_ratio(flagged)))


def test_chained_steps_equal_the_job(spark, sf001):
    clean = read_clean(spark, table_path(sf001, "ledger_clean"))
    for top_up in ("running_min", "min_amount"):
        assert_same_rows(
            _chained(clean, top_up).toPandas(),
            features.ledger_features(clean, top_up=top_up).toPandas(),
            top_up,
        )


def test_chained_steps_on_invented_members(spark):
    rows = clean_frame(spark, GOLDEN + EDGES)
    assert_same_rows(_chained(rows, "running_min").toPandas(), features.ledger_features(rows).toPandas(), "rm")


def test_discount_ratio_is_null_at_zero_gross(spark):
    rows = clean_frame(spark, EDGES)
    ratios = {r["seq"]: r["discount_pct"] for r in discounts.discount_ratio(rows).collect()}
    assert ratios[36] is None
    assert abs(ratios[40] - 0.1) < 1e-12
    flags = {r["seq"]: r["p_discount"] for r in discounts.discount_flag(rows).collect()}
    assert flags[40] and flags[37] and flags[39] and not flags[38] and not flags[36]


def test_orphan_listing_matches_flags(spark, sf001):
    clean = read_clean(spark, table_path(sf001, "ledger_clean"))
    by_join = vouchers.orphan_redemptions(clean).select("seq")
    by_window = vouchers.flag_orphans(clean).filter("is_orphan").select("seq")
    assert_same_rows(by_join.toPandas(), by_window.toPandas(), "orphans")
    kept = vouchers.drop_orphan_redemptions(clean)
    assert kept.count() + by_join.count() == clean.count()
    assert kept.filter(F.col("trx_type") == "Redemption").join(by_join, "seq").count() == 0


def test_window_steps_split_hot_members_the_same(spark, sf0001):
    clean = read_clean(spark, table_path(sf0001, "ledger_clean"))
    for name in ("voucher_balance", "attach_redemptions", "voucher_flags"):
        fn = getattr(steps, name)
        # Tiny thresholds send most members through the chunked path.
        chunked = fn(clean, hot_rows=20, chunk_rows=3).toPandas()
        assert_same_rows(chunked, fn(clean).toPandas(), name)


def test_step_outputs_follow_the_chain(spark):
    rows = clean_frame(spark, GOLDEN + EDGES)
    kept = vouchers.drop_orphan_redemptions(rows)
    assert_same_rows(steps.drop_orphan_redemptions(rows).toPandas(), kept.toPandas(), "kept")
    balanced = vouchers.voucher_balance(vouchers.split_voucher_amounts(kept), "min_amount")
    assert_same_rows(
        steps.voucher_balance(rows, top_up="min_amount").toPandas(),
        balanced.select(*S.CLEAN_COLUMNS, *steps.BALANCE_COLUMNS).toPandas(),
        "balance",
    )
