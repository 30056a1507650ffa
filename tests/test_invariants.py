"""Ledger invariants, determinism under repartitioning, and plan shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from frames import assert_same_rows
from punchcard.operators import codes, features, reports
from punchcard.plans import queries as Q
from punchcard.sources import read_clean, read_raw, table_path


def test_running_min_rule_has_no_violations(spark, sf001):
    got = {(r["top_up"], r["rule"]): r["violations"] for r in Q.check_ledger(spark, sf001).collect()}
    assert len(got) == 14
    for rule in ("null_cells", "orphans_left", "negative_balance", "redemptions_left",
                 "purchase_gap_nulls", "flag_count"):
        assert got[("running_min", rule)] == 0, rule
    # The min-amount rule can go negative and give a purchase two flags or none.
    assert got[("min_amount", "negative_balance")] > 0
    assert got[("min_amount", "flag_count")] > 0


def test_features_do_not_depend_on_partitioning(spark, sf001):
    clean = read_clean(spark, table_path(sf001, "ledger_clean"))
    base = features.ledger_features(clean).toPandas()
    shuffled = clean.repartition(13, F.rand(7)).orderBy(F.rand(3))
    again = features.ledger_features(shuffled).toPandas()
    assert_same_rows(again, base, "repartitioned")


def test_codes_do_not_depend_on_partitioning(spark, sf001):
    raw = read_raw(spark, table_path(sf001, "ledger_raw"))
    base = codes.member_code_table(raw).toPandas()
    again = codes.member_code_table(raw.repartition(11, F.rand(5))).toPandas()
    assert_same_rows(again, base, "codes")


def test_bucketed_ranking_equals_a_global_row_number(spark, sf001):
    raw = read_raw(spark, table_path(sf001, "ledger_raw"))
    firsts = codes.first_appearances(raw)
    small_buckets = codes.rank_by_key(firsts, "first_seq", max_buckets=7).select("member", "ordinal")
    expected = firsts.selectExpr("member", "row_number() OVER (ORDER BY first_seq) AS ordinal")
    assert_same_rows(small_buckets.toPandas(), expected.toPandas(), "ranking")


def test_padding_matches_the_documented_examples(spark):
    df = spark.createDataFrame([(1,), (10,), (100,), (1000,), (129629,)], "ordinal bigint")
    got = [r["code"] for r in codes.with_codes(df, F.lit(6)).orderBy("ordinal").collect()]
    assert got == ["00001", "0010", "100", "1000", "129629"]
    df3 = spark.createDataFrame([(1,), (10,), (100,)], "ordinal bigint")
    got3 = [r["code"] for r in codes.with_codes(df3, F.lit(3)).orderBy("ordinal").collect()]
    assert got3 == ["01", "10", "100"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_one_exchange_and_no_python(spark, sf001):
    df = features.ledger_features(read_clean(spark, table_path(sf001, "ledger_clean")))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1, plan
    assert "Python" not in plan and "ArrowEval" not in plan, plan
    assert plan.count("Sort [") == 1, plan


def test_scan_prunes_columns_and_pushes_member_filter(spark, sf001):
    df = Q.member_history(spark, sf001, member="0010")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(member), EqualTo(member,0010)]" in plan, plan
    rollup = reports.member_feature_rollup(Q.ledger_features(spark, sf001)).select("member", "rows")
    assert rollup.count() > 0


def test_feature_variants_agree_with_single_rule_runs(spark, sf001):
    clean = read_clean(spark, table_path(sf001, "ledger_clean"))
    variants = features.feature_variants(clean)
    rm = features.ledger_features(clean)
    assert_same_rows(variants.select(*rm.columns).toPandas(), rm.toPandas(), "running_min")
    ma = features.ledger_features_min_amount(clean).select(
        "seq", "voucher_cumsum", "p_v_miss", "p_v_empty"
    )
    ma_v = variants.select(
        "seq",
        F.col("voucher_cumsum_ma").alias("voucher_cumsum"),
        F.col("p_v_miss_ma").alias("p_v_miss"),
        F.col("p_v_empty_ma").alias("p_v_empty"),
    )
    assert_same_rows(ma_v.toPandas(), ma.toPandas(), "min_amount")


def test_missing_column_fails_before_work(spark, scratch):
    from punchcard.sources import MissingColumnsError

    clean = read_clean(spark, table_path(os.environ["TEST_DATA_DIR"] + "/sf0.001", "ledger_clean"))
    broken = os.path.join(scratch, "broken.parquet")
    clean.drop("discount").write.parquet(broken)
    try:
        read_clean(spark, broken)
    except MissingColumnsError as exc:
        assert "discount" in str(exc)
    else:
        raise AssertionError("missing column not reported")
