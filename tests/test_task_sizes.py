"""How much of a ledger the tasks of large steps hold."""

import datetime
import os

from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.operators import codes, features, reports, tasks
from punchcard.streaming import common, ledger_stream, spell_stream

START = datetime.date(2020, 1, 1)


def _ledger(spark, schema, rows=2000):
    """An invented ledger of 40 members who buy every third day."""
    made = spark.range(rows).select(
        F.col("id").alias("seq"),
        (F.col("id") % 40).alias("member"),
        F.date_add(F.lit(START), (F.col("id") / 40).cast("int") * 3).alias("date"),
        F.lit("Purchase").alias("trx_type"),
        F.lit("Payment").alias("device"),
        F.lit(2).alias("value"),
        F.lit(0).alias("discount"),
        F.lit(datetime.datetime(2021, 1, 1)).alias("loaded_at"),
    )
    return made.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_spells_of_a_stream_are_found_in_tasks_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 50)
    landing, out = os.path.join(scratch, "raw"), os.path.join(scratch, "spells")
    _ledger(spark, S.RAW_SCHEMA).write.parquet(landing)
    spell_stream.spell_stream(spark, landing, out)
    files = [f for f in os.listdir(f"{out}/spells/batch_id=0") if f.endswith(".parquet")]
    assert len(files) > 20  # 40 members in 40 tasks, of which some share one
    spells = spell_stream.current_spells(spark, out).collect()
    assert len(spells) == 40 and {row.purchases for row in spells} == {50}


def test_balance_stream_reads_each_row_once(spark, scratch, monkeypatch):
    read = []

    def run(writer, checkpoint):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        read.extend(p["numInputRows"] for p in query.recentProgress)

    monkeypatch.setattr(common, "run_to_completion", run)
    landing, out = os.path.join(scratch, "clean"), os.path.join(scratch, "balances")
    _ledger(spark, S.CLEAN_SCHEMA).write.parquet(landing)
    ledger_stream.member_balance_stream(spark, landing, out)
    assert sum(read) == 2000
    assert {row.rows for row in ledger_stream.member_balances(spark, out).collect()} == {50}


def test_codes_are_joined_without_sorting_the_ledger(spark):
    raw = _ledger(spark, S.RAW_SCHEMA)
    coded = codes.pseudonymize(raw, codes.member_code_table(raw))
    assert "ShuffledHashJoin" in _plan(coded) and "SortMergeJoin" not in _plan(coded)
    assert coded.select("member").distinct().count() == 40


def test_lifetime_value_is_added_up_in_tasks_of_bounded_size(spark, monkeypatch):
    clean = _ledger(spark, S.CLEAN_SCHEMA)
    monkeypatch.setattr(tasks, "TASK_ROWS", 50)
    value = reports.member_lifetime_value(clean)
    assert ", 40), REPARTITION_BY_NUM" in _plan(value)
    assert {(row.purchases, row.active_months) for row in value.collect()} == {(50, 5)}


def test_features_are_derived_in_tasks_of_bounded_size(spark, monkeypatch):
    clean = _ledger(spark, S.CLEAN_SCHEMA)
    monkeypatch.setattr(tasks, "TASK_ROWS", 50)
    prepared = features.ledger_features(clean)
    plan = _plan(prepared)
    assert ", 40), REPARTITION_BY_NUM" in plan and plan.count("Exchange") == 1
    assert prepared.filter("delta_p = 3").count() == 1960  # all but each member's last purchase
