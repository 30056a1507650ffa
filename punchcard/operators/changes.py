"""Change feed against the raw ledger: merge (upsert/delete, latest wins) and append.

The feed is reduced to the last change of each ``seq``. Raw rows without a
change pass through as they are: while the changed keys are few, Spark
broadcasts them and the raw ledger is not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard import schema as S

PAYLOAD = ["member", "date", "trx_type", "device", "value", "discount", "loaded_at"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One record per change_id (exact repeats of a record collapse)."""
    return changes.dropDuplicates(["change_id"])


def merge_changes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes by seq; the last change (loaded_at, change_id) wins.

    A seq without changes keeps its raw row; a delete of an unknown seq does
    nothing. Applying the same feed twice gives the same table.
    """
    content = F.struct("op", *PAYLOAD)
    latest = (
        distinct_changes(changes)
        .groupBy("seq")
        .agg(F.max_by(content, F.struct("loaded_at", "change_id")).alias("e"))
        .select("seq", "e.*")
    )
    changed = latest.filter(F.col("op") == "upsert").select(*S.RAW_COLUMNS)
    return raw.join(latest.select("seq"), "seq", "left_anti").select(*S.RAW_COLUMNS).unionByName(changed)


def append_new_rows(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Raw rows followed by every upsert record whose seq is not in the raw ledger.

    Nothing is replaced or removed, so repeated records and several changes to
    one new seq all appear.
    """
    new_rows = (
        changes.filter(F.col("op") == "upsert")
        .join(raw.select("seq"), "seq", "left_anti")
        .select(*S.RAW_COLUMNS)
    )
    return raw.select(*S.RAW_COLUMNS).unionByName(new_rows)


# Reference SQL (DuckDB dialect) over views ledger_raw and ledger_changes.
MERGE_LEDGER_CHANGES_SQL = """
WITH feed AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY change_id ORDER BY change_id) AS copy_no
    FROM ledger_changes) WHERE copy_no = 1
),
last_change AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY seq ORDER BY loaded_at DESC, change_id DESC) AS pos
    FROM feed) WHERE pos = 1
)
SELECT r.seq, r.member, r.date, r.trx_type, r.device, r.value, r.discount, r.loaded_at
FROM ledger_raw r WHERE r.seq NOT IN (SELECT seq FROM last_change)
UNION ALL
SELECT seq, member, date, trx_type, device, value, discount, loaded_at
FROM last_change WHERE op = 'upsert'
"""

APPEND_ROWS_SQL = """
SELECT seq, member, date, trx_type, device, value, discount, loaded_at FROM ledger_raw
UNION ALL
SELECT seq, member, date, trx_type, device, value, discount, loaded_at FROM ledger_changes
WHERE op = 'upsert' AND seq NOT IN (SELECT seq FROM ledger_raw)
"""
