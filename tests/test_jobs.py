"""Jobs that write tables: replacement on rerun, in-place merges and restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from punchcard import schema as S
from punchcard.plans import jobs
from punchcard.plans import queries as Q
from punchcard.sources import MissingColumnsError, read_changes, read_raw, table_complete, table_path


def _copy_table(spark, src, dst):
    spark.read.parquet(src).write.parquet(dst)


def test_feature_job_rerun_replaces_output(spark, sf001, scratch):
    out = os.path.join(scratch, "prepared")
    src = table_path(sf001, "ledger_clean")
    jobs.run_feature_job(spark, src, out)
    jobs.run_feature_job(spark, src, out)
    assert table_complete(spark, out)
    assert_same_rows(spark.read.parquet(out).toPandas(), Q.ledger_features(spark, sf001).toPandas(), "job")


def test_feature_job_checks_columns_before_writing(spark, sf001, scratch):
    broken = os.path.join(scratch, "broken")
    spark.read.parquet(table_path(sf001, "ledger_clean")).drop("device").write.parquet(broken)
    out = os.path.join(scratch, "never")
    with pytest.raises(MissingColumnsError):
        jobs.run_feature_job(spark, broken, out)
    assert not os.path.exists(out)


def test_raw_to_prepared_job_writes_all_tables(spark, sf001, scratch):
    paths = [os.path.join(scratch, n) for n in ("quarantine", "clean", "prepared")]
    jobs.run_raw_to_prepared(spark, table_path(sf001, "ledger_raw"), *paths)
    assert_same_rows(
        spark.read.parquet(paths[2]).toPandas(), Q.raw_to_prepared(spark, sf001).toPandas(), "prepared"
    )
    quarantine = spark.read.parquet(paths[0])
    assert quarantine.filter("reason IS NULL").count() == 0
    assert quarantine.count() == Q.validate_raw_ledger(spark, sf001).filter("NOT valid").count()


def test_merge_job_is_in_place_and_idempotent(spark, sf001, scratch):
    raw = os.path.join(scratch, "raw")
    _copy_table(spark, table_path(sf001, "ledger_raw"), raw)
    feed = table_path(sf001, "ledger_changes")
    expected = Q.merge_ledger_changes(spark, sf001).toPandas()
    for run in ("merged", "again"):
        jobs.run_merge_changes_job(spark, raw, feed)
        assert_same_rows(read_raw(spark, raw).toPandas(), expected, run)
    assert os.listdir(jobs.staging_folder(raw)) == []


def test_merge_job_keeps_rows_added_between_runs_of_one_feed(spark, sf001, scratch):
    raw = os.path.join(scratch, "raw")
    _copy_table(spark, table_path(sf001, "ledger_raw"), raw)
    feed = table_path(sf001, "ledger_changes")
    jobs.run_merge_changes_job(spark, raw, feed)
    merged = read_raw(spark, raw)
    rows = merged.count()
    added = merged.orderBy("seq").limit(50).withColumn("seq", F.col("seq") + 10**12)
    spark.createDataFrame(added.collect(), added.schema).write.mode("append").parquet(raw)
    jobs.run_merge_changes_job(spark, raw, feed)
    assert read_raw(spark, raw).count() == rows + 50


def _stop_while_replacing(monkeypatch, path):
    """The next write of ``path`` clears the table and then fails, like a job that is stopped there."""
    write = jobs.write_table

    def stopped(df, to, *args):
        if to == path:
            shutil.rmtree(path)
            os.makedirs(path)
            raise KeyboardInterrupt
        write(df, to, *args)

    monkeypatch.setattr(jobs, "write_table", stopped)


def test_stopped_replacements_finish_in_a_new_session(spark, sf001, scratch, monkeypatch):
    raw, prepared = (os.path.join(scratch, n) for n in ("raw", "prepared"))
    feed, clean, fixes = (table_path(sf001, n) for n in ("ledger_changes", "ledger_clean", "ledger_corrections"))
    _copy_table(spark, table_path(sf001, "ledger_raw"), raw)
    jobs.run_feature_job(spark, clean, prepared)
    runs = {
        raw: (lambda s: jobs.run_merge_changes_job(s, raw, feed), Q.merge_ledger_changes),
        prepared: (
            lambda s: jobs.run_refresh_after_corrections(s, prepared, clean, fixes),
            Q.refresh_features_after_corrections,
        ),
    }
    for path, (run, query) in runs.items():
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            _stop_while_replacing(patch, path)
            run(spark)
        assert not table_complete(spark, path)
        # Nothing of the stopped session is known to the next one but the files.
        later = spark.newSession()
        run(later)
        want = query(spark, sf001).toPandas()
        assert_same_rows(later.read.parquet(path).select(*want.columns).toPandas(), want, path)


def test_small_feeds_leave_the_raw_ledger_unshuffled(spark, sf001):
    plan = Q.merge_ledger_changes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_refresh_after_corrections_job(spark, sf001, scratch):
    prepared = os.path.join(scratch, "prepared")
    clean = table_path(sf001, "ledger_clean")
    fixes = table_path(sf001, "ledger_corrections")
    jobs.run_feature_job(spark, clean, prepared)
    jobs.run_refresh_after_corrections(spark, prepared, clean, fixes)
    want = Q.refresh_features_after_corrections(spark, sf001).toPandas()
    got = spark.read.parquet(prepared).select(*S.PREPARED_COLUMNS).toPandas()
    assert_same_rows(got, want, "refreshed")


def test_extend_codes_job_appends_only_new_members(spark, sf001, scratch):
    codes_path = os.path.join(scratch, "codes")
    clean_path = os.path.join(scratch, "clean")
    jobs.run_clean_job(spark, table_path(sf001, "ledger_raw"), clean_path, codes_path)
    before = spark.read.parquet(codes_path).select("member", "ordinal", "code").toPandas()
    jobs.run_extend_codes_job(spark, codes_path, table_path(sf001, "ledger_changes"))
    jobs.run_extend_codes_job(spark, codes_path, table_path(sf001, "ledger_changes"))
    after = spark.read.parquet(codes_path).select("member", "ordinal", "code")
    assert after.count() == after.select("member").distinct().count()
    assert_same_rows(after.toPandas(), Q.extend_member_codes(spark, sf001).toPandas(), "extended")
    kept = after.toPandas().merge(before, on="member", suffixes=("", "_old"))
    assert (kept["code"] == kept["code_old"]).all()


def test_validation_runs_from_the_command_line(spark, sf001, scratch):
    raw = table_path(sf001, "ledger_raw")
    valid, quarantine = (os.path.join(scratch, n) for n in ("valid", "quarantine"))
    jobs.main(["validate", "--raw", raw, "--valid", valid, "--quarantine", quarantine])
    kept, refused = spark.read.parquet(valid), spark.read.parquet(quarantine)
    assert kept.count() + refused.count() == read_raw(spark, raw).count()
    assert kept.count() > 0 and refused.filter("reason IS NULL").count() == 0


def test_extend_codes_job_gives_new_members_of_a_feed_the_next_codes(spark, sf001, scratch):
    stored, clean, feed = (os.path.join(scratch, n) for n in ("codes", "clean", "feed"))
    jobs.run_clean_job(spark, table_path(sf001, "ledger_raw"), clean, stored)
    known = spark.read.parquet(stored).count()
    # Made up for the test: the feed's first upserts belong to cards never seen before.
    upserts = read_changes(spark, table_path(sf001, "ledger_changes")).filter("op = 'upsert' AND trx_type = 'Purchase'")
    upserts.orderBy("loaded_at", "change_id").limit(3).withColumn("member", -F.col("change_id")).write.parquet(feed)
    for _ in range(2):
        jobs.run_extend_codes_job(spark, stored, feed)
    added = spark.read.parquet(stored).filter("member < 0")
    assert sorted(r.ordinal for r in added.collect()) == [known + k for k in range(1, added.count() + 1)]
    assert 0 < added.count() <= 3 and spark.read.parquet(stored).count() == known + added.count()
