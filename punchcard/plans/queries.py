"""Named queries over a folder of ledger tables.

Each function takes a session and the folder holding ``ledger_raw.parquet``,
``ledger_clean.parquet``, ``ledger_changes.parquet`` and
``ledger_corrections.parquet`` and returns a lazy DataFrame; nothing is
collected to the driver beyond the scalars some plans need (a key range, the
ledger's last day, a member code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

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
    history,
    profiling,
    purchases,
    reports,
    steps,
    tasks,
    vouchers,
)
from punchcard.plans import nightly
from punchcard.session import scratch_path
from punchcard.sources import read_changes, read_clean, read_corrections, read_raw, table_path, write_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, table_path(folder, "ledger_raw"))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return read_clean(spark, table_path(folder, "ledger_clean"))


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_changes(spark, table_path(folder, "ledger_changes"))


def _corrections(spark: SparkSession, folder: str) -> DataFrame:
    return read_corrections(spark, table_path(folder, "ledger_corrections"))


# Feature job and its variants ------------------------------------------------


def ledger_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.ledger_features(_clean(spark, folder))


def ledger_features_min_amount(spark: SparkSession, folder: str) -> DataFrame:
    return features.ledger_features_min_amount(_clean(spark, folder))


def activation_gap_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return reports.activation_gap_to_purchase(features.feature_variants(_clean(spark, folder)))


def activation_gap_rule_diff(spark: SparkSession, folder: str) -> DataFrame:
    return reports.activation_gap_rule_diff(features.feature_variants(_clean(spark, folder)))


def top_up_rule_diff(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_up_rule_diff(features.feature_variants(_clean(spark, folder)))


def feature_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    return reports.feature_control_totals(clean, features.feature_variants(clean))


def check_ledger(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    return reports.check_ledger(clean, features.feature_variants(clean))


def member_features(spark: SparkSession, folder: str, member: str | None = None) -> DataFrame:
    """Prepared rows of one member; selecting first lets the filter reach the scan."""
    return features.ledger_features(profiling.member_history(_clean(spark, folder), member))


def orphan_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    return vouchers.orphan_redemptions(_clean(spark, folder))


def unattached_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    return vouchers.unattached_redemptions(_clean(spark, folder))


def member_feature_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_feature_rollup(ledger_features(spark, folder))


def monthly_voucher_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_voucher_usage(ledger_features(spark, folder))


def top_missed_voucher_members(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_missed_voucher_members(ledger_features(spark, folder))


def member_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_gap_stats(ledger_features(spark, folder))


def purchase_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.purchase_gap_quantiles(ledger_features(spark, folder))


def negative_balance_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.negative_balance_audit(ledger_features_min_amount(spark, folder))


def voucher_balance_month_end(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_end_balances(_clean(spark, folder))


def voucher_liability_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.voucher_liability_by_month(_clean(spark, folder))


# Clean-ledger profiles -----------------------------------------------------------


def order_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.order_ledger(_clean(spark, folder))


def member_history(spark: SparkSession, folder: str, member: str | None = None) -> DataFrame:
    return profiling.member_history(_clean(spark, folder), member)


def daily_ledger_totals(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.daily_ledger_totals(_clean(spark, folder))


def member_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.member_monthly_spend(_clean(spark, folder))


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_transactions(_clean(spark, folder))


def same_day_voucher_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.same_day_voucher_cycles(_clean(spark, folder))


def discount_depth_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.discount_depth_distribution(_clean(spark, folder))


def lapsed_members(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.lapsed_members(_clean(spark, folder))


def top_members_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_members_by_spend(_clean(spark, folder))


def first_activation_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.first_activation_to_purchase(_clean(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.cohort_retention(_clean(spark, folder))


def member_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_lifetime_value(_clean(spark, folder))


def member_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.member_day_summary(_clean(spark, folder))


def redemption_after_activation(spark: SparkSession, folder: str) -> DataFrame:
    return credit_spend.redemption_after_activation(_clean(spark, folder))


def voucher_credit_age(spark: SparkSession, folder: str) -> DataFrame:
    return credit_spend.voucher_credit_age(_clean(spark, folder))


def voucher_breakage(spark: SparkSession, folder: str) -> DataFrame:
    return credit_spend.voucher_breakage(_clean(spark, folder))


# Raw-ledger profiles, validation and cleaning ----------------------------------------


def ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.ledger_summary(
        {"ledger_raw": _raw(spark, folder), "ledger_clean": _clean(spark, folder)}
    )


def observation_period(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.observation_period(
        {"ledger_raw": _raw(spark, folder), "ledger_clean": _clean(spark, folder)}
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(_raw(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.preview_rows(_raw(spark, folder))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.late_rows_report(_raw(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return profiling.value_counts({"raw": raw, "clean": cleaning.recode_devices(cleaning.exclude_types(raw))})


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.label_variants(_raw(spark, folder))


def validate_raw_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.validation_report(_raw(spark, folder))


def member_code_table(spark: SparkSession, folder: str) -> DataFrame:
    return codes.member_code_table(_raw(spark, folder))


def last_member_codes(spark: SparkSession, folder: str) -> DataFrame:
    return codes.last_member_codes(member_code_table(spark, folder))


def clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return codes.clean_ledger(_raw(spark, folder))


def check_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    table = codes.member_code_table(raw)
    return reports.check_pseudonyms(raw, codes.clean_ledger(raw), table)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cleaning_funnel(_raw(spark, folder))


def raw_to_prepared(spark: SparkSession, folder: str) -> DataFrame:
    from punchcard.plans import pipelines

    return pipelines.raw_to_prepared(_raw(spark, folder))


# Change feed and corrections ------------------------------------------------------


def merge_ledger_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.merge_changes(_raw(spark, folder), _changes(spark, folder))


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    return changes.append_new_rows(_raw(spark, folder), _changes(spark, folder))


def extend_member_codes(spark: SparkSession, folder: str) -> DataFrame:
    return codes.extend_member_codes(_raw(spark, folder), _changes(spark, folder))


def refresh_prepared_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    from punchcard.plans import pipelines

    # The cleaning steps read the merged ledger several times; it is merged once.
    merged = scratch_path(spark, "merged-ledger")
    write_table(merge_ledger_changes(spark, folder), merged)
    return pipelines.raw_to_prepared(read_raw(spark, merged))


def apply_ledger_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.apply_corrections(_clean(spark, folder), _corrections(spark, folder))


def dangling_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.dangling_corrections(_clean(spark, folder), _corrections(spark, folder))


def refresh_features_after_corrections(spark: SparkSession, folder: str) -> DataFrame:
    from punchcard.plans import pipelines

    clean = _clean(spark, folder)
    fixes = _corrections(spark, folder)
    return pipelines.refresh_after_corrections(features.ledger_features(clean), clean, fixes)


# Sketches -----------------------------------------------------------------------


def approx_distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_members(_raw(spark, folder))


def approx_daily_distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_distinct_members(_raw(spark, folder))


def member_history_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.member_history_length_quantiles(_raw(spark, folder))


def heavy_hitter_members(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitter_members(_raw(spark, folder))


# Streams, run until the given tables are consumed -----------------------------------


def streaming_raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from punchcard.streaming import raw_stream

    out = raw_stream.ingest_raw(spark, table_path(folder, "ledger_raw"))
    return raw_stream.ingested_rows(spark, out)


def streaming_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    from punchcard.streaming import raw_stream

    out = raw_stream.daily_totals_stream(spark, table_path(folder, "ledger_raw"))
    return raw_stream.daily_totals(spark, out)


def streaming_member_balance(spark: SparkSession, folder: str) -> DataFrame:
    from punchcard.streaming import ledger_stream

    out = ledger_stream.member_balance_stream(spark, table_path(folder, "ledger_clean"))
    return ledger_stream.member_balances(spark, out)


def streaming_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    from punchcard.streaming import ledger_stream

    raw_path = table_path(folder, "ledger_raw")
    out = ledger_stream.merge_changes_stream(spark, raw_path, table_path(folder, "ledger_changes"))
    return ledger_stream.stored_ledger(spark, out, raw_path)


# Flags and learning ------------------------------------------------------------------


def purchase_device_flag(spark: SparkSession, folder: str) -> DataFrame:
    from punchcard.operators import flags

    return flags.purchase_device_flag(_clean(spark, folder))


def return_flag(spark: SparkSession, folder: str) -> DataFrame:
    from punchcard.operators import flags

    return flags.return_flag(_raw(spark, folder))


# Single steps of the cleaning and feature jobs ---------------------------------------


def scan_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return steps.scan_ledger(_clean(spark, folder))


def write_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared ledger written as Parquet to a new folder under the checkpoint folder, read back."""
    path = scratch_path(spark, "prepared-ledger")
    write_table(features.ledger_features(_clean(spark, folder)), path)
    return spark.read.parquet(path)


def exclude_types(spark: SparkSession, folder: str) -> DataFrame:
    return steps.exclude_returns(_raw(spark, folder))


def recode_devices(spark: SparkSession, folder: str) -> DataFrame:
    return steps.recode_devices(_raw(spark, folder))


def pseudonymize_members(spark: SparkSession, folder: str) -> DataFrame:
    return steps.pseudonymize_members(_raw(spark, folder))


def split_voucher_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return steps.split_voucher_amounts(_clean(spark, folder))


def discount_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return steps.discount_ratio(_clean(spark, folder))


def discount_flag(spark: SparkSession, folder: str) -> DataFrame:
    return steps.discount_flag(_clean(spark, folder))


def drop_orphan_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    return steps.drop_orphan_redemptions(_clean(spark, folder))


def voucher_balance(spark: SparkSession, folder: str) -> DataFrame:
    return steps.voucher_balance(_clean(spark, folder))


def voucher_balance_min_amount(spark: SparkSession, folder: str) -> DataFrame:
    return steps.voucher_balance(_clean(spark, folder), top_up="min_amount")


def attach_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    return steps.attach_redemptions(_clean(spark, folder))


def activation_gap(spark: SparkSession, folder: str) -> DataFrame:
    return steps.activation_gap(_clean(spark, folder))


def purchase_gap(spark: SparkSession, folder: str) -> DataFrame:
    return steps.purchase_gap(_clean(spark, folder))


def voucher_flags(spark: SparkSession, folder: str) -> DataFrame:
    return steps.voucher_flags(_clean(spark, folder))


# History, purchases and the nightly run ------------------------------------------------


def ledger_row_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history written as a table under the checkpoint folder, read back."""
    path = scratch_path(spark, "row-history")
    write_table(history.row_history(_raw(spark, folder), _changes(spark, folder)), path)
    return spark.read.parquet(path)


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    return history.restated_months(history.row_history(_raw(spark, folder), _changes(spark, folder)))


def redate_orphan_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.redate_orphan_redemptions(_clean(spark, folder))


def voucher_use_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return credit_forecast.voucher_use_forecast(_clean(spark, folder))


def purchase_history_features(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.purchase_history_features(_clean(spark, folder))


def member_purchase_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.member_purchase_forecast(_clean(spark, folder))


def repurchase_curve(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.repurchase_curve(_clean(spark, folder), ledger_features(spark, folder))


def member_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.member_rfm_scores(_clean(spark, folder))


def nightly_ledger_run(spark: SparkSession, folder: str) -> DataFrame:
    """One run from the folder's raw ledger and changes to new tables under the checkpoint folder; returns its log."""
    out = scratch_path(spark, "nightly")
    made = [f"{out}/{name}" for name in ("merged", "quarantine", "clean", "prepared", "log")]
    paths = nightly.LedgerPaths(table_path(folder, "ledger_raw"), table_path(folder, "ledger_changes"), *made)
    return nightly.run_log(spark, paths.log, nightly.run_nightly(spark, paths))


# Activity over time --------------------------------------------------------------------


def rolling_member_spend(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rolling_member_spend(_clean(spark, folder))


def shopping_spells(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    days = activity.member_days(activity.valid_purchases(raw))
    return activity.shopping_spells(tasks.spread(days, raw.count(), "member"))


def streaming_shopping_spells(spark: SparkSession, folder: str) -> DataFrame:
    from punchcard.streaming import spell_stream

    return spell_stream.current_spells(spark, spell_stream.spell_stream(spark, table_path(folder, "ledger_raw")))


def ledger_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals at every level, from partial totals stored under the checkpoint folder."""
    path = scratch_path(spark, "partial-totals")
    activity.add_partial_totals(_raw(spark, folder), path, "0")
    return activity.ledger_subtotals(spark, path)
