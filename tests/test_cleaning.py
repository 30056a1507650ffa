"""Cleaning, validation and codes on invented raw rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgers import RAW_CLEANING, raw_frame
from punchcard import schema as S
from punchcard.operators import cleaning, codes


def test_clean_ledger_walkthrough(spark):
    out = {r["seq"]: r for r in codes.clean_ledger(raw_frame(spark, RAW_CLEANING)).collect()}
    assert sorted(out) == [2, 3, 4, 5]
    assert (out[2]["member"], out[2]["device"]) == ("1", "Payment")
    assert (out[3]["member"], out[3]["device"]) == ("2", "Loyalty Voucher")
    assert (out[4]["member"], out[4]["device"]) == ("1", "Loyalty Voucher")
    assert (out[5]["member"], out[5]["device"]) == ("3", "Payment")
    table = {r["member"]: r["ordinal"] for r in codes.member_code_table(raw_frame(spark, RAW_CLEANING)).collect()}
    assert table == {700: 1, 500: 2, 900: 3}


def test_labels_match_whole_and_exactly(spark):
    # Made-up raw rows with labels that differ only in case or spacing.
    rows = [
        (1, 1, dt.date(2020, 1, 1), "Purchase ", "Loyalty", Decimal("1.00"), Decimal("0.00"), dt.datetime(2020, 1, 2)),
        (2, 1, dt.date(2020, 1, 1), "Purchase", "Loyalty Voucher", Decimal("1.00"), Decimal("0.00"), dt.datetime(2020, 1, 2)),
        (3, 1, dt.date(2020, 1, 1), "return", "Financial  Voucher", Decimal("1.00"), Decimal("0.00"), dt.datetime(2020, 1, 2)),
        (4, None, dt.date(2020, 1, 1), "Purchase", "Payment", Decimal("1.00"), Decimal("0.00"), dt.datetime(2020, 1, 2)),
        (5, 2, None, "Return", None, None, Decimal("0.00"), dt.datetime(2020, 1, 2)),
    ]
    raw = raw_frame(spark, rows)
    reasons = {r["seq"]: r["reason"] for r in cleaning.validation_report(raw).collect()}
    assert reasons == {1: "bad_trx_type", 2: None, 3: "bad_trx_type", 4: "missing_member", 5: "missing_date"}
    cleaned = {r["seq"]: r for r in codes.clean_ledger(raw).collect()}
    assert 5 not in cleaned and 3 in cleaned
    assert cleaned[2]["device"] == "Loyalty Voucher" and cleaned[3]["device"] == "Financial  Voucher"
    assert cleaned[4]["member"] is None
    variants = {(r["column_name"], r["label"]): r["canonical"] for r in cleaning.label_variants(raw).collect()}
    assert variants == {
        ("trx_type", "Purchase "): "Purchase",
        ("trx_type", "return"): "Return",
        ("device", "Financial  Voucher"): "Financial Voucher",
    }


def test_new_members_from_the_feed_get_codes_after_existing_ones(spark):
    raw = raw_frame(spark, RAW_CLEANING)
    at = dt.datetime(2020, 2, 1)
    # Made-up change records: two new members, one member only seen on a return.
    feed = spark.createDataFrame(
        [
            (1, "upsert", 100, 42, dt.date(2020, 2, 1), "Purchase", "Payment", Decimal("5.00"), Decimal("0.00"), at),
            (2, "upsert", 101, 41, dt.date(2020, 2, 1), "Purchase", "Payment", Decimal("5.00"), Decimal("0.00"),
             at - dt.timedelta(hours=1)),
            (3, "upsert", 102, 43, dt.date(2020, 2, 1), "Return", "Payment", Decimal("-5.00"), Decimal("0.00"), at),
            (4, "upsert", 103, 700, dt.date(2020, 2, 1), "Purchase", "Payment", Decimal("5.00"), Decimal("0.00"), at),
            (5, "delete", 104, None, None, None, None, None, None, at),
        ],
        S.CHANGES_SCHEMA,
    )
    got = {r["member"]: (r["ordinal"], r["code"]) for r in codes.extend_member_codes(raw, feed).collect()}
    assert got == {700: (1, "1"), 500: (2, "2"), 900: (3, "3"), 41: (4, "4"), 42: (5, "5")}
