"""First-in-first-out matching of voucher credit to the spends that use it."""

from __future__ import annotations

import datetime as dt

from frames import assert_same_rows
from ledgers import A, P, R, _row, clean_frame
from punchcard.operators import credit_spend
from punchcard.sources import read_clean, table_path

# Invented member: 10 of credit held before the ledger starts (a spend of 10
# comes first), then two activations spent by later redemptions.
ROWS = [
    _row(1, "Q1", "2020-01-01", P, 30, 0),
    _row(2, "Q1", "2020-01-01", R, -10, 0),
    _row(3, "Q1", "2020-01-05", A, 20, 0),
    _row(4, "Q1", "2020-01-09", P, 40, 0),
    _row(5, "Q1", "2020-01-09", R, -15, 0),
    _row(6, "Q1", "2020-01-20", A, 10, 0),
    _row(7, "Q1", "2020-02-01", P, 50, 0),
    _row(8, "Q1", "2020-02-01", R, -10, 0),
    _row(9, "Q1", "2020-03-01", P, 20, 0),
    _row(10, "Q1", "2020-03-01", R, -4, 0),
]


def test_oldest_credit_is_spent_first(spark):
    got = {r["seq"]: r for r in credit_spend.redemption_after_activation(clean_frame(spark, ROWS)).collect()}
    assert set(got) == {3, 6}
    # Credit 3 (20): 15 spent by seq 5, the last 5 by seq 8.
    assert (got[3]["first_spend_seq"], got[3]["used_up_seq"]) == (5, 8)
    assert got[3]["days_to_first_spend"] == 4 and got[3]["used_up_date"] == dt.date(2020, 2, 1)
    # Credit 6 (10): 5 spent by seq 8, 4 by seq 10, one cent left: not used up.
    assert (got[6]["first_spend_seq"], got[6]["used_up_seq"]) == (8, None)
    assert got[6]["days_to_used_up"] is None


def test_small_buckets_and_hot_members_give_the_same_matches(spark, sf0001):
    clean = read_clean(spark, table_path(sf0001, "ledger_clean"))
    plain = credit_spend.redemption_after_activation(clean).toPandas()
    # A bucket narrower than most amounts spreads a spend over many buckets;
    # tiny thresholds send most members through the chunked running sums.
    narrow = credit_spend.redemption_after_activation(clean, bucket="3.5", hot_rows=20, chunk_rows=3).toPandas()
    assert_same_rows(narrow, plain, "narrow buckets, hot members")


def test_credit_age_bands_of_the_invented_member(spark):
    got = {
        (r["month"].isoformat(), r["age_band"]): (r["credits"], float(r["outstanding"]))
        for r in credit_spend.voucher_credit_age(clean_frame(spark, ROWS)).collect()
    }
    assert got == {
        ("2020-01-01", "0-30 days"): (2, 15.0),
        ("2020-02-01", "31-90 days"): (1, 5.0),
        ("2020-03-01", "31-90 days"): (1, 1.0),
    }


def test_credit_age_bands_add_up_to_month_end_balances(spark, sf001):
    from punchcard.operators import reports

    clean = read_clean(spark, table_path(sf001, "ledger_clean"))
    aged = credit_spend.voucher_credit_age(clean).groupBy("month").sum("outstanding").collect()
    by_age = {r["month"]: float(r["sum(outstanding)"]) for r in aged}
    liability = reports.voucher_liability_by_month(clean).collect()
    expected = {r["month"]: float(r["liability"]) for r in liability if r["liability"] != 0}
    assert by_age == expected


def test_breakage_of_the_invented_member(spark):
    rows = credit_spend.voucher_breakage(clean_frame(spark, ROWS), horizons=(30, 90)).collect()
    # 90 days after either activation lies beyond the ledger's last day.
    assert [(r["month"].isoformat(), r["horizon_days"]) for r in rows] == [("2020-01-01", 30)]
    (r,) = rows
    # After 30 days credit 3 is used up (spend through 2020-02-04 is 35) and
    # credit 6 keeps 5 of its 10.
    assert (r["credits"], float(r["credit"]), float(r["unspent"])) == (2, 30.0, 5.0)
    assert abs(r["unspent_share"] - 5 / 30) < 1e-12
