"""Each query against its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from frames import assert_same_rows
from punchcard.operators import (
    activity,
    approx,
    changes,
    cleaning,
    codes,
    corrections,
    credit_forecast,
    credit_spend,
    features,
    flags,
    history,
    profiling,
    purchases,
    reports,
    steps,
)
from punchcard.plans import queries as Q

CASES = {
    "ledger_features": (Q.ledger_features, features.LEDGER_FEATURES_SQL),
    "ledger_features_min_amount": (Q.ledger_features_min_amount, features.LEDGER_FEATURES_MIN_AMOUNT_SQL),
    "activation_gap_to_purchase": (Q.activation_gap_to_purchase, features.ACTIVATION_GAP_TO_PURCHASE_SQL),
    "activation_gap_rule_diff": (Q.activation_gap_rule_diff, reports.ACTIVATION_GAP_RULE_DIFF_SQL),
    "top_up_rule_diff": (Q.top_up_rule_diff, reports.TOP_UP_RULE_DIFF_SQL),
    "feature_control_totals": (Q.feature_control_totals, reports.FEATURE_CONTROL_TOTALS_SQL),
    "check_ledger": (Q.check_ledger, reports.CHECK_LEDGER_SQL),
    "member_features": (Q.member_features, reports.MEMBER_FEATURES_SQL),
    "orphan_redemptions": (Q.orphan_redemptions, reports.ORPHAN_REDEMPTIONS_SQL),
    "unattached_redemptions": (Q.unattached_redemptions, reports.UNATTACHED_REDEMPTIONS_SQL),
    "member_feature_rollup": (Q.member_feature_rollup, reports.MEMBER_FEATURE_ROLLUP_SQL),
    "monthly_voucher_usage": (Q.monthly_voucher_usage, reports.MONTHLY_VOUCHER_USAGE_SQL),
    "top_missed_voucher_members": (Q.top_missed_voucher_members, reports.TOP_MISSED_VOUCHER_MEMBERS_SQL),
    "member_gap_stats": (Q.member_gap_stats, reports.MEMBER_GAP_STATS_SQL),
    "negative_balance_audit": (Q.negative_balance_audit, reports.NEGATIVE_BALANCE_AUDIT_SQL),
    "voucher_balance_month_end": (Q.voucher_balance_month_end, reports.VOUCHER_BALANCE_MONTH_END_SQL),
    "voucher_liability_by_month": (Q.voucher_liability_by_month, reports.VOUCHER_LIABILITY_BY_MONTH_SQL),
    "order_ledger": (Q.order_ledger, profiling.ORDER_LEDGER_SQL),
    "member_history": (Q.member_history, profiling.MEMBER_HISTORY_SQL),
    "daily_ledger_totals": (Q.daily_ledger_totals, profiling.DAILY_LEDGER_TOTALS_SQL),
    "member_monthly_spend": (Q.member_monthly_spend, profiling.MEMBER_MONTHLY_SPEND_SQL),
    "duplicate_transactions": (Q.duplicate_transactions, profiling.DUPLICATE_TRANSACTIONS_SQL),
    "same_day_voucher_cycles": (Q.same_day_voucher_cycles, profiling.SAME_DAY_VOUCHER_CYCLES_SQL),
    "discount_depth_distribution": (Q.discount_depth_distribution, profiling.DISCOUNT_DEPTH_DISTRIBUTION_SQL),
    "lapsed_members": (Q.lapsed_members, profiling.LAPSED_MEMBERS_SQL),
    "top_members_by_spend": (Q.top_members_by_spend, profiling.TOP_MEMBERS_BY_SPEND_SQL),
    "first_activation_to_purchase": (Q.first_activation_to_purchase, profiling.FIRST_ACTIVATION_TO_PURCHASE_SQL),
    "cohort_retention": (Q.cohort_retention, profiling.COHORT_RETENTION_SQL),
    "member_lifetime_value": (Q.member_lifetime_value, reports.MEMBER_LIFETIME_VALUE_SQL),
    "member_day_summary": (Q.member_day_summary, profiling.MEMBER_DAY_SUMMARY_SQL),
    "redemption_after_activation": (Q.redemption_after_activation, credit_spend.REDEMPTION_AFTER_ACTIVATION_SQL),
    "voucher_credit_age": (Q.voucher_credit_age, credit_spend.VOUCHER_CREDIT_AGE_SQL),
    "voucher_breakage": (Q.voucher_breakage, credit_spend.VOUCHER_BREAKAGE_SQL),
    "scan_ledger": (Q.scan_ledger, steps.SCAN_LEDGER_SQL),
    "exclude_types": (Q.exclude_types, steps.EXCLUDE_TYPES_SQL),
    "recode_devices": (Q.recode_devices, steps.RECODE_DEVICES_SQL),
    "pseudonymize_members": (Q.pseudonymize_members, steps.PSEUDONYMIZE_MEMBERS_SQL),
    "split_voucher_amounts": (Q.split_voucher_amounts, steps.SPLIT_VOUCHER_AMOUNTS_SQL),
    "discount_ratio": (Q.discount_ratio, steps.DISCOUNT_RATIO_SQL),
    "discount_flag": (Q.discount_flag, steps.DISCOUNT_FLAG_SQL),
    "drop_orphan_redemptions": (Q.drop_orphan_redemptions, steps.DROP_ORPHAN_REDEMPTIONS_SQL),
    "voucher_balance": (Q.voucher_balance, steps.VOUCHER_BALANCE_SQL),
    "voucher_balance_min_amount": (Q.voucher_balance_min_amount, steps.VOUCHER_BALANCE_MIN_AMOUNT_SQL),
    "attach_redemptions": (Q.attach_redemptions, steps.ATTACH_REDEMPTIONS_SQL),
    "activation_gap": (Q.activation_gap, steps.ACTIVATION_GAP_SQL),
    "purchase_gap": (Q.purchase_gap, steps.PURCHASE_GAP_SQL),
    "voucher_flags": (Q.voucher_flags, steps.VOUCHER_FLAGS_SQL),
    "write_ledger": (Q.write_ledger, features.LEDGER_FEATURES_SQL),
    "patch_rows": (Q.apply_ledger_corrections, corrections.APPLY_LEDGER_CORRECTIONS_SQL),
    "member_codes": (Q.member_code_table, codes.MEMBER_CODE_TABLE_SQL),
    "ledger_summary": (Q.ledger_summary, profiling.LEDGER_SUMMARY_SQL),
    "observation_period": (Q.observation_period, profiling.OBSERVATION_PERIOD_SQL),
    "column_profile": (Q.column_profile, profiling.COLUMN_PROFILE_SQL),
    "preview_rows": (Q.preview_rows, profiling.PREVIEW_ROWS_SQL),
    "late_rows_report": (Q.late_rows_report, profiling.LATE_ROWS_REPORT_SQL),
    "value_counts": (Q.value_counts, codes.VALUE_COUNTS_SQL),
    "label_variants": (Q.label_variants, cleaning.LABEL_VARIANTS_SQL),
    "validate_raw_ledger": (Q.validate_raw_ledger, cleaning.VALIDATE_RAW_LEDGER_SQL),
    "member_code_table": (Q.member_code_table, codes.MEMBER_CODE_TABLE_SQL),
    "last_member_codes": (Q.last_member_codes, codes.LAST_MEMBER_CODES_SQL),
    "clean_ledger": (Q.clean_ledger, codes.CLEAN_LEDGER_SQL),
    "check_pseudonyms": (Q.check_pseudonyms, reports.CHECK_PSEUDONYMS_SQL),
    "cleaning_funnel": (Q.cleaning_funnel, reports.CLEANING_FUNNEL_SQL),
    "raw_to_prepared": (Q.raw_to_prepared, reports.RAW_TO_PREPARED_SQL),
    "merge_ledger_changes": (Q.merge_ledger_changes, changes.MERGE_LEDGER_CHANGES_SQL),
    "append_rows": (Q.append_rows, changes.APPEND_ROWS_SQL),
    "extend_member_codes": (Q.extend_member_codes, codes.EXTEND_MEMBER_CODES_SQL),
    "refresh_prepared_after_changes": (Q.refresh_prepared_after_changes, reports.REFRESH_PREPARED_AFTER_CHANGES_SQL),
    "apply_ledger_corrections": (Q.apply_ledger_corrections, corrections.APPLY_LEDGER_CORRECTIONS_SQL),
    "dangling_corrections": (Q.dangling_corrections, corrections.DANGLING_CORRECTIONS_SQL),
    "refresh_features_after_corrections": (
        Q.refresh_features_after_corrections,
        reports.REFRESH_FEATURES_AFTER_CORRECTIONS_SQL,
    ),
    "heavy_hitter_members": (Q.heavy_hitter_members, approx.HEAVY_HITTER_MEMBERS_SQL),
    "purchase_device_flag": (Q.purchase_device_flag, flags.PURCHASE_DEVICE_FLAG_SQL),
    "return_flag": (Q.return_flag, flags.RETURN_FLAG_SQL),
    "rolling_member_spend": (Q.rolling_member_spend, activity.ROLLING_MEMBER_SPEND_SQL),
    "shopping_spells": (Q.shopping_spells, activity.SHOPPING_SPELLS_SQL),
    "ledger_row_history": (Q.ledger_row_history, history.LEDGER_ROW_HISTORY_SQL),
    "restated_months": (Q.restated_months, history.RESTATED_MONTHS_SQL),
    "redate_orphan_redemptions": (Q.redate_orphan_redemptions, corrections.REDATE_ORPHAN_REDEMPTIONS_SQL),
    "voucher_use_forecast": (Q.voucher_use_forecast, credit_forecast.VOUCHER_USE_FORECAST_SQL),
    "purchase_history_features": (Q.purchase_history_features, purchases.PURCHASE_HISTORY_FEATURES_SQL),
    "repurchase_curve": (Q.repurchase_curve, purchases.REPURCHASE_CURVE_SQL),
    "member_rfm_scores": (Q.member_rfm_scores, purchases.MEMBER_RFM_SCORES_SQL),
}

TABLES = ("ledger_raw", "ledger_clean", "ledger_changes", "ledger_corrections")


def _duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(folder, name)}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    fn, sql = CASES[name]
    got = fn(spark, folder).toPandas()
    want = _duck(folder).execute(sql).df()
    assert_same_rows(got, want, name)
