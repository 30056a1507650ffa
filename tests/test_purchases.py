"""Purchase histories, repurchase curve, scores and forecasts on given and invented ledgers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from ledgers import GOLDEN, clean_frame
from punchcard import schema as S
from punchcard.operators import features, purchases
from punchcard.sources import read_clean, table_path

START = dt.date(2018, 1, 1)


def invented_purchases(seed, members, most, values=(5, 10, 20)):
    """Made-up purchases with many equal days, counts and amounts."""
    rng = random.Random(seed)
    rows = []
    for member in range(members):
        for _ in range(rng.randint(1, most)):
            day = START + dt.timedelta(days=rng.randint(0, 20) * 30)
            amount = Decimal(rng.choice(values)).quantize(Decimal("0.01"))
            rows.append((len(rows), f"{member:03d}", day, S.PURCHASE, S.PAYMENT, amount, Decimal("0.00")))
    return rows


def test_features_of_hot_members_equal_those_of_others(spark, sf001):
    clean = read_clean(spark, table_path(sf001, "ledger_clean"))
    plain = purchases.purchase_history_features(clean).toPandas()
    assert_same_rows(purchases.purchase_history_features(clean, hot_rows=30, chunk_rows=3).toPandas(), plain, "chunked")


@pytest.mark.parametrize("cut", [5, 8, 12])
def test_later_rows_change_only_the_targets(spark, cut):
    known = purchases.purchase_history_features(clean_frame(spark, GOLDEN)).drop("redeems", "next_gap")
    before = purchases.purchase_history_features(clean_frame(spark, GOLDEN[:cut])).drop("redeems", "next_gap")
    seqs = [row[0] for row in GOLDEN[:cut]]
    assert_same_rows(before.toPandas(), known.filter(F.col("seq").isin(seqs)).toPandas(), "known")


def test_curve_equals_a_count_over_all_purchases(spark):
    clean = clean_frame(spark, GOLDEN + invented_purchases(1, 60, 6))
    prepared = features.ledger_features(clean).filter("trx_type = 'Purchase'").collect()
    last = max(row[2] for row in GOLDEN + invented_purchases(1, 60, 6))
    groups = {}
    for row in prepared:
        state = "redeemed" if row.p_v_red else "missed" if row.p_v_miss else "empty"
        groups.setdefault(state, []).append((row.delta_p if row.delta_p is not None else (last - row.date).days, row.delta_p is not None))
    want = {}
    for state, times in groups.items():
        away = 1.0
        for day in sorted({t for t, back in times if back}):
            at_risk = sum(t >= day for t, _ in times)
            returned = sum(t == day and back for t, back in times)
            away *= 1 - returned / at_risk
            want[state, day] = (at_risk, returned, pytest.approx(away))
    found = purchases.repurchase_curve(clean, features.ledger_features(clean)).collect()
    assert {(r["state"], r["days"]): (r["at_risk"], r["returned"], r["away"]) for r in found} == want
    assert len(found) == len(want)


@pytest.mark.parametrize(("members", "most"), [(1, 1), (7, 3), (200, 4)])
def test_scores_count_who_is_worse_also_with_many_ties(spark, members, most):
    rows = invented_purchases(2, members, most)
    last = max(row[2] for row in rows)
    totals = {}
    for _, member, day, _, _, value, _ in rows:
        latest, n, spend = totals.get(member, (START, 0, 0))
        totals[member] = (max(latest, day), n + 1, spend + value)
    want = {}
    for member, own in totals.items():
        scores = [1 + 5 * sum(other[k] < own[k] for other in totals.values()) // len(totals) for k in range(3)]
        want[member] = ((last - own[0]).days, own[1], own[2], *scores)
    found = purchases.member_rfm_scores(clean_frame(spark, rows)).collect()
    assert {r.member: tuple(r)[1:] for r in found} == want


def test_scores_of_a_ledger_without_purchases(spark):
    assert purchases.member_rfm_scores(clean_frame(spark, GOLDEN).filter("trx_type = 'Activation'")).count() == 0


def test_places_among_values_are_exact(spark):
    rng = random.Random(4)
    values = sorted(int(rng.gauss(0, 3000)) for _ in range(5000)) + [10**6] * 2500
    df = spark.createDataFrame([(v,) for v in values], "v long")
    places = [1, 2, 2500, 4999, 5000, 5001, 7500]
    assert purchases.values_at(df, "v", places) == [values[p - 1] for p in places]


def test_backtest_beats_the_mean_and_sees_no_later_row(spark, sf001):
    clean = read_clean(spark, table_path(sf001, "ledger_clean"))
    found = purchases.member_purchase_forecast(clean)
    error = purchases.forecast_error(found).first()
    assert error["members"] > 100 and error["forecast_error"] < error["mean_error"]
    assert found.filter("forecast IS NULL OR forecast < 0 OR backtest < 0 OR isnan(forecast)").count() == 0
    last = clean.agg(F.max("date")).first()[0]
    kept = clean.filter((F.col("date") <= F.date_sub(F.lit(last), 90)) | ((F.col("date") == last) & (F.col("seq") % 2 == 0)))
    fewer = {r.member: r.backtest for r in purchases.member_purchase_forecast(kept).collect()}
    known = {r.member: r.backtest for r in found.collect() if r.backtest is not None}
    assert {m: pytest.approx(b) for m, b in known.items()} == {m: fewer[m] for m in known}


def test_forecast_of_a_short_ledger(spark):
    rows = invented_purchases(3, 5, 2)
    single = [rows[0][:2] + (START,) + rows[0][3:]]
    (row,) = purchases.member_purchase_forecast(clean_frame(spark, single)).collect()
    assert row.forecast == 0 and row.backtest is None and row.actual == 1
    counts = Counter(r[1] for r in rows)
    assert {r.member for r in purchases.member_purchase_forecast(clean_frame(spark, rows)).collect()} == set(counts)
