"""Estimates stay within their error bounds of the exact values."""

from __future__ import annotations

import numpy as np
import pytest

from punchcard.plans import queries as Q
from punchcard.sources import read_raw, table_path


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_raw(spark, table_path(sf001, "ledger_raw")).select("member", "date", "trx_type").toPandas()


def _rank_error(values, q, estimate):
    """How far the estimate's possible ranks lie from the wanted one, as a share of all values."""
    low, high = np.mean(values < estimate), np.mean(values <= estimate)
    return max(0.0, low - q, q - high)


def test_distinct_members_per_label(spark, sf001, raw):
    got = Q.approx_distinct_members(spark, sf001).toPandas().set_index("trx_type")
    exact = raw.groupby("trx_type")["member"].nunique()
    exact["*"] = raw["member"].nunique()
    assert set(got.index) == set(exact.index)
    exact = exact.reindex(got.index)
    assert ((got["members"] - exact).abs() <= 0.05 * exact).all()
    assert got.loc["*", "rows"] == len(raw)


def test_daily_distinct_members(spark, sf001, raw):
    got = Q.approx_daily_distinct_members(spark, sf001).toPandas().set_index("date")["members"]
    exact = raw.groupby("date")["member"].nunique()
    assert len(got) == len(exact)
    exact = exact.reindex(got.index)
    assert ((got - exact).abs() <= 0.05 * exact).all()


def test_purchase_gap_quantiles(spark, sf001):
    gaps = Q.ledger_features(spark, sf001).select("delta_p").dropna().toPandas()["delta_p"].to_numpy()
    for row in Q.purchase_gap_quantiles(spark, sf001).collect():
        assert row["n"] == len(gaps)
        assert _rank_error(gaps, row["q"], row["gap"]) <= 0.001


def test_history_length_quantiles(spark, sf001, raw):
    lengths = raw.groupby("member").size().to_numpy()
    for row in Q.member_history_length_quantiles(spark, sf001).collect():
        assert row["members"] == len(lengths)
        assert _rank_error(lengths, row["q"], row["rows_per_member"]) <= 0.001
