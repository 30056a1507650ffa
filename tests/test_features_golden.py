"""The feature job on invented members with hand-worked results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgers import EDGES, EDGES_EXPECTED, GOLDEN, GOLDEN_EXPECTED, clean_frame
from punchcard.operators import features

FLAGS = ("p_v_red", "p_v_miss", "p_v_empty", "p_discount")


def _by_seq(df):
    return {r["seq"]: r for r in df.collect()}


def _check(row, red, cumsum, delta_a, delta_p, flags):
    assert row["voucher_red"] == Decimal(str(red)).quantize(Decimal("0.01")), row
    assert row["voucher_cumsum"] == Decimal(str(cumsum)).quantize(Decimal("0.01")), row
    assert row["delta_a"] == delta_a, row
    assert row["delta_p"] == delta_p, row
    assert {f for f in FLAGS if row[f]} == flags, row


def test_golden_member_both_rules(spark):
    for top_up in ("running_min", "min_amount"):
        got = _by_seq(features.ledger_features(clean_frame(spark, GOLDEN), top_up=top_up))
        assert set(got) == set(GOLDEN_EXPECTED)
        for seq, expected in GOLDEN_EXPECTED.items():
            _check(got[seq], *expected)


def test_golden_member_totals(spark):
    """Totals of member M1: 12 rows, attached spend -20, delta_a sums to 94."""
    out = features.ledger_features(clean_frame(spark, GOLDEN)).collect()
    assert len(out) == 12
    assert sum(r["voucher_red"] for r in out if r["trx_type"] == "Purchase") == Decimal("-20.00")
    assert sum(r["delta_a"] for r in out if r["delta_a"] is not None) == 94
    assert min(r["voucher_cumsum"] for r in out) >= 0
    first = min(out, key=lambda r: r["seq"])
    assert first["delta_p"] == 58


def test_edge_members_running_min(spark):
    got = _by_seq(features.ledger_features(clean_frame(spark, EDGES)))
    assert set(got) == set(EDGES_EXPECTED)
    for seq, (red, cumsum, da, dp, flags, _) in EDGES_EXPECTED.items():
        _check(got[seq], red, cumsum, da, dp, flags)


def test_edge_members_min_amount(spark):
    got = _by_seq(features.ledger_features(clean_frame(spark, EDGES), top_up="min_amount"))
    for seq, (red, cumsum, da, dp, flags, ma) in EDGES_EXPECTED.items():
        if ma is not None:
            cumsum, voucher_flags = ma
            flags = voucher_flags | (flags & {"p_discount"})
        _check(got[seq], red, cumsum, da, dp, flags)


def test_activation_gap_to_purchase_option(spark):
    got = _by_seq(features.ledger_features(clean_frame(spark, EDGES), activation_to="purchase"))
    assert got[32]["delta_a"] == 10
    assert got[46]["delta_a"] == 2
    same = features.ledger_features(clean_frame(spark, EDGES))
    for row in same.collect():
        if row["seq"] not in (32, 46):
            assert got[row["seq"]]["delta_a"] == row["delta_a"]


def test_unknown_rule_is_rejected(spark):
    with pytest.raises(ValueError):
        features.ledger_features(clean_frame(spark, EDGES), top_up="other")
