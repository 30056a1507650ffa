"""Row versions over time, and the whole job in one run with its log."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from frames import assert_same_rows
from punchcard import schema as S
from punchcard.operators import changes, history
from punchcard.plans import jobs, nightly
from punchcard.plans import queries as Q
from punchcard.sources import read_changes, read_raw, table_path

NOON = dt.datetime(2020, 1, 1, 12)


def invented_feed(seed):
    """Made-up rows and changes: late, repeated and equal load times, deletes of known and unknown rows."""
    rng = random.Random(seed)
    day = dt.date(2020, 1, 1)

    def content():
        return (rng.choice([1, 2, None]), day, S.PURCHASE, S.PAYMENT, Decimal(rng.randint(1, 9)).quantize(Decimal("0.01")), Decimal("0.00"))

    raw = [(seq, *content(), NOON + dt.timedelta(hours=rng.randint(0, 5))) for seq in range(8)]
    feed = []
    for change in range(40):
        op = rng.choice(["upsert", "upsert", "delete"])
        row = (change, op, rng.randint(0, 11), *(content() if op == "upsert" else (None,) * 6), NOON + dt.timedelta(hours=rng.randint(-2, 9)))
        feed += [row] * rng.randint(1, 2)
    return raw, feed


@pytest.mark.parametrize("seed", [1, 2])
def test_the_ledger_can_be_shown_as_of_any_moment(spark, seed):
    raw, feed = invented_feed(seed)
    ledger, changed = spark.createDataFrame(raw, S.RAW_SCHEMA), spark.createDataFrame(feed, S.CHANGES_SCHEMA)
    found = history.row_history(ledger, changed).cache()
    versions = {}
    for row in raw:
        versions[row[0]] = [(row[-1], row)]
    for change in sorted(set(feed), key=lambda r: (r[-1], r[0])):
        known = versions.setdefault(change[2], [])
        since = max([change[-1], *[at for at, _ in known]])
        known.append((since, None if change[1] == "delete" else change[2:]))
    for hours in range(-3, 11):
        moment = NOON + dt.timedelta(hours=hours)
        want = {seq: [row for at, row in known if at <= moment][-1:] for seq, known in versions.items()}
        want = sorted(row for (row,) in (w for w in want.values() if w) if row)
        got = [tuple(r) for r in history.ledger_at(found, moment).orderBy("seq").collect()]
        assert [(r[0], r[5], r[-1]) for r in got] == [(r[0], r[5], r[-1]) for r in want], moment
    assert_same_rows(history.ledger_at(found).toPandas(), changes.merge_changes(ledger, changed).toPandas(), "now")


def test_open_versions_are_the_merged_ledger(spark, sf001):
    now = history.ledger_at(Q.ledger_row_history(spark, sf001))
    assert_same_rows(now.toPandas(), Q.merge_ledger_changes(spark, sf001).toPandas(), "now")


def _options(sf001, scratch):
    made = {name: os.path.join(scratch, name) for name in ("merged", "quarantine", "clean", "prepared", "log")}
    return {"raw": table_path(sf001, "ledger_raw"), "changes": table_path(sf001, "ledger_changes")} | made


def test_one_command_runs_all_steps_and_keeps_earlier_logs(spark, sf001, scratch):
    options = _options(sf001, scratch)
    command = ["nightly", *[part for name, path in options.items() for part in (f"--{name}", path)]]
    jobs.main(command)
    jobs.main(command)
    log = nightly.run_log(spark, options["log"])
    assert log.select("run").distinct().count() == 2 and log.count() == 8
    first = log.orderBy("started_at", "step_no").limit(4).collect()
    assert [r.step for r in first] == ["merge", "validate", "clean", "features"]
    assert first[0].rows_in == read_raw(spark, options["raw"]).count()
    assert [r.rows_in for r in first[1:]] == [r.rows_out for r in first[:-1]]
    tables = [spark.read.parquet(options[name]) for name in ("merged", "clean", "prepared")]
    counts = [(t.count(), t.select("member").dropna().distinct().count()) for t in tables]
    assert [(r.rows_out, r.members) for r in first if r.step != "validate"] == counts
    assert spark.read.parquet(options["quarantine"]).count() == first[0].rows_out - first[1].rows_out
    assert_same_rows(tables[2].toPandas(), Q.refresh_prepared_after_changes(spark, sf001).toPandas(), "prepared")


def test_a_stopped_run_is_finished_by_the_next_one(spark, sf001, scratch, monkeypatch):
    options = _options(sf001, scratch)
    paths = nightly.LedgerPaths(**options)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(nightly.codes, "clean_ledger", stopped)
        nightly.run_nightly(spark, paths)
    assert [r.step for r in nightly.run_log(spark, paths.log).orderBy("step_no").collect()] == ["merge", "validate"]
    run = nightly.run_nightly(spark, paths)
    assert nightly.run_log(spark, paths.log, run).count() == 4 and nightly.run_log(spark, paths.log).count() == 6
    merged = changes.merge_changes(read_raw(spark, paths.raw), read_changes(spark, paths.changes))
    assert_same_rows(read_raw(spark, paths.merged).toPandas(), merged.toPandas(), "merged")
    with pytest.raises(ValueError, match="table of its own"):
        nightly.run_nightly(spark, nightly.LedgerPaths(**options | {"merged": paths.raw}))
