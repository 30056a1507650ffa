"""Streaming jobs over a landing folder that receives files over time.

The test splits the given tables into several files by load month, so the
stream sees them as separate micro-batches in arrival order, and re-delivers
one file to check that rows are not counted twice.
"""

from __future__ import annotations

import os
import shutil
import time

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import assert_same_rows
from punchcard.plans import queries as Q
from punchcard.sources import read_changes, read_clean, read_raw, table_path
from punchcard.streaming import ledger_stream, raw_stream, spell_stream


def _land(df, order_col, landing, parts=4):
    """Write ``df`` as ``parts`` files in ``order_col`` order, oldest first."""
    os.makedirs(landing, exist_ok=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        target = os.path.join(landing, f"part-{i:03d}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(target + ".tmp")
        src = [f for f in os.listdir(target + ".tmp") if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(target + ".tmp", src), target + ".parquet")
        time.sleep(0.05)
    return landing


def _duck(folder):
    con = duckdb.connect()
    for name in ("ledger_raw", "ledger_clean", "ledger_changes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.fixture(scope="module")
def raw_landing(spark, sf001, tmp_path_factory):
    raw = read_raw(spark, table_path(sf001, "ledger_raw"))
    landing = str(tmp_path_factory.mktemp("raw-landing"))
    return _land(raw, "loaded_at", landing)


def test_ingest_in_batches_with_redelivery_and_restart(spark, sf001, raw_landing, scratch):
    out = os.path.join(scratch, "ingest")
    staging = os.path.join(scratch, "landing")
    shutil.copytree(raw_landing, staging)
    raw_stream.ingest_raw(spark, staging, out, files_per_batch=1)
    # Re-deliver an already ingested file under a new name, then restart the stream.
    shutil.copy(os.path.join(staging, "part-002.parquet"), os.path.join(staging, "part-900.parquet"))
    raw_stream.ingest_raw(spark, staging, out, files_per_batch=1)
    got = raw_stream.ingested_rows(spark, out)
    assert got.count() == got.select("seq").distinct().count()
    want = _duck(sf001).execute(raw_stream.STREAMING_RAW_INGEST_SQL).df()
    assert_same_rows(got.toPandas(), want, "ingest")
    reasons = {r["reason"] for r in raw_stream.quarantined(spark, out).select("reason").distinct().collect()}
    assert reasons and None not in reasons


def test_daily_totals_over_batches(spark, sf001, raw_landing, scratch):
    out = os.path.join(scratch, "totals")
    raw_stream.daily_totals_stream(spark, raw_landing, out, files_per_batch=1)
    want = _duck(sf001).execute(raw_stream.STREAMING_DAILY_TOTALS_SQL).df()
    assert_same_rows(raw_stream.daily_totals(spark, out).toPandas(), want, "totals")


def test_each_day_is_written_once_when_its_limit_has_passed(spark, sf001, raw_landing, scratch):
    out, staging = os.path.join(scratch, "totals"), os.path.join(scratch, "landing")
    os.makedirs(staging)
    files = sorted(f for f in os.listdir(raw_landing) if f.endswith(".parquet"))
    for part in (files[:2], files[2:]):  # the stream stops in between
        for name in part:
            shutil.copy(os.path.join(raw_landing, name), staging)
        raw_stream.daily_totals_stream(spark, staging, out, files_per_batch=1)
    final = raw_stream.final_days(spark, out)
    assert final.count() == final.select("date", "trx_type").distinct().count() > 0
    assert final.select("batch_id").distinct().count() > 2
    # Rows arrive by load time, so what was written is what the whole ledger gives for those days.
    horizon = read_raw(spark, table_path(sf001, "ledger_raw")).agg(F.max("loaded_at")).first()[0]
    want = raw_stream.daily_totals(spark, out).filter(F.date_add("date", 8) <= F.lit(horizon.date()))
    same = ["date", "trx_type", "rows", "value_sum"]
    assert_same_rows(final.select(*same).toPandas(), want.select(*same).toPandas(), "final days")


def test_spells_of_the_stream_equal_those_of_the_table_whatever_the_order(spark, sf001, scratch):
    raw = read_raw(spark, table_path(sf001, "ledger_raw"))
    # Arrival in the order of a hash: rows come late, and spells are lengthened and joined afterwards.
    landing = _land(raw.withColumn("_at", F.xxhash64("seq")), "_at", os.path.join(scratch, "landing"), parts=3)
    out = os.path.join(scratch, "spells")
    spell_stream.spell_stream(spark, landing, out, files_per_batch=1)
    shutil.copy(os.path.join(landing, "part-001.parquet"), os.path.join(landing, "part-900.parquet"))
    spell_stream.spell_stream(spark, landing, out, files_per_batch=1)
    assert_same_rows(spell_stream.current_spells(spark, out).toPandas(), Q.shopping_spells(spark, sf001).toPandas(), "spells")


def test_member_balances_over_batches(spark, sf001, scratch):
    clean = read_clean(spark, table_path(sf001, "ledger_clean"))
    landing = _land(clean, "seq", os.path.join(scratch, "clean-landing"), parts=3)
    out = os.path.join(scratch, "balances")
    ledger_stream.member_balance_stream(spark, landing, out, files_per_batch=1)
    want = _duck(sf001).execute(ledger_stream.STREAMING_MEMBER_BALANCE_SQL).df()
    assert_same_rows(ledger_stream.member_balances(spark, out).toPandas(), want, "balances")


def test_change_feed_merge_over_batches(spark, sf001, scratch):
    feed = read_changes(spark, table_path(sf001, "ledger_changes"))
    landing = _land(feed, "loaded_at", os.path.join(scratch, "feed-landing"), parts=3)
    out = os.path.join(scratch, "merge")
    raw_path = table_path(sf001, "ledger_raw")
    ledger_stream.merge_changes_stream(spark, raw_path, landing, out, files_per_batch=1)
    got = ledger_stream.stored_ledger(spark, out, raw_path)
    assert_same_rows(got.toPandas(), Q.merge_ledger_changes(spark, sf001).toPandas(), "merge")
    # Restarting with nothing new changes nothing.
    ledger_stream.merge_changes_stream(spark, raw_path, landing, out, files_per_batch=1)
    assert_same_rows(
        ledger_stream.stored_ledger(spark, out, raw_path).toPandas(),
        Q.merge_ledger_changes(spark, sf001).toPandas(),
        "merge rerun",
    )
