"""Totals at every level from stored partial totals."""

from __future__ import annotations

import itertools
import os
from collections import defaultdict

from punchcard.operators import activity, cleaning
from punchcard.sources import read_raw, table_path


def test_every_level_from_partial_totals_added_bit_by_bit(spark, sf001, scratch):
    raw = read_raw(spark, table_path(sf001, "ledger_raw"))
    stored = os.path.join(scratch, "partials")
    activity.add_partial_totals(raw.filter("seq % 3 = 0"), stored, "1")
    activity.add_partial_totals(raw.filter("seq % 3 = 1"), stored, "2")
    # A batch that is run again replaces what it added.
    activity.add_partial_totals(raw.filter("seq % 3 > 0"), stored, "2")
    want = defaultdict(lambda: [0, 0, set()])
    for row in cleaning.valid_rows(raw).collect():
        levels = (row.date.replace(day=1), row.trx_type, row.device)
        for shown in itertools.product((True, False), repeat=3):
            total = want[tuple(v if s else None for v, s in zip(levels, shown, strict=True))]
            total[0] += 1
            total[1] += row.value
            total[2].add(row.member)
    found = {tuple(r)[:3]: r for r in activity.ledger_subtotals(spark, stored).collect()}
    assert set(found) == set(want)
    for key, (rows, value, members) in want.items():
        row = found[key]
        assert (row["rows"], row.value_sum) == (rows, value)
        assert row.members == len(members) if len(members) < 100 else abs(row.members - len(members)) <= 0.05 * len(members)


def test_subtotals_of_no_rows(spark, sf001, scratch):
    activity.add_partial_totals(read_raw(spark, table_path(sf001, "ledger_raw")).limit(0), f"{scratch}/partials", "1")
    assert activity.ledger_subtotals(spark, f"{scratch}/partials").count() == 0
