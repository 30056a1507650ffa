"""Proposed days for redemptions without a purchase, applied as corrections."""

from __future__ import annotations

import datetime as dt
import os

from punchcard.operators import corrections, vouchers
from punchcard.sources import read_clean


def test_applied_proposals_leave_only_members_who_never_bought(spark, data_root):
    for folder in ("sf0.001", "odd"):
        clean = read_clean(spark, os.path.join(data_root, folder, "ledger_clean.parquet"))
        proposals = corrections.redate_orphan_redemptions(clean)
        fixes = corrections.redating_corrections(proposals, dt.datetime(2020, 1, 1), last_corr_id=50)
        assert fixes.count() == fixes.select("corr_id").distinct().count() > 0
        assert fixes.filter("corr_id <= 50").isEmpty()
        patched = corrections.apply_corrections(clean, fixes)
        never_bought = clean.join(vouchers.purchase_days(clean), "member", "left_anti")
        left = {r.seq for r in vouchers.orphan_redemptions(patched).select("seq").collect()}
        assert left == {r.seq for r in never_bought.filter("trx_type = 'Redemption'").select("seq").collect()}
