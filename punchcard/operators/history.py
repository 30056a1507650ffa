"""Every version of every raw transaction, with the time in which it was in force.

Rows that no change names have one version and pass through without a shuffle
while the changed keys are few; only changed rows and their changes are ordered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.operators.changes import MERGE_LEDGER_CHANGES_SQL, PAYLOAD, distinct_changes

LOAD = "load"
HISTORY_COLUMNS = ["seq", "version", "op", *PAYLOAD, "valid_from", "valid_to"]


def row_history(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions of each ``seq``: its loaded row, if any, then its changes by loaded_at and change_id.

    A version holds from ``valid_from``, the latest load time so far, until the
    next one's; the last has no ``valid_to``. A change that arrives with an
    earlier load time than its forerunner so replaces it at once, and no two
    versions of a row hold at the same moment. Deletions are versions without
    content.
    """
    feed = distinct_changes(changes)
    changed = feed.select("seq").distinct()
    loaded = raw.select(*S.RAW_COLUMNS).withColumns({"op": F.lit(LOAD), "change_id": F.lit(None).cast("bigint")})
    once = loaded.join(changed, "seq", "left_anti").withColumns(
        {"version": F.lit(1), "valid_from": F.col("loaded_at"), "valid_to": F.lit(None).cast("timestamp_ntz")}
    )
    content = {c: F.when(F.col("op") != "delete", F.col(c)) for c in PAYLOAD if c != "loaded_at"}
    versions = loaded.join(changed, "seq", "left_semi").unionByName(feed.withColumns(content))
    # The loaded row comes first, whatever its time: it has no change_id, and nulls sort first.
    w = Window.partitionBy("seq").orderBy(F.col("op") != LOAD, "loaded_at", "change_id")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = versions.withColumns(
        {
            "version": F.row_number().over(w),
            "valid_from": F.max("loaded_at").over(so_far),
            "_next": F.lead("loaded_at").over(w),
        }
    ).withColumn("valid_to", F.when(F.col("_next").isNotNull(), F.greatest("valid_from", "_next")))
    return once.select(*HISTORY_COLUMNS).unionByName(numbered.select(*HISTORY_COLUMNS))


def ledger_at(history: DataFrame, moment: dt.datetime | None = None) -> DataFrame:
    """The raw ledger as it stood at ``moment``, or as it stands now."""
    if moment is None:
        found = history.filter("valid_to IS NULL")
    else:
        at = F.lit(moment).cast("timestamp_ntz")
        found = history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
    return found.filter("op <> 'delete'").select(*S.RAW_COLUMNS)


CLOSING_DAY = 8


def restated_months(history: DataFrame) -> DataFrame:
    """Rows and value of each month and type when its books closed, beside what the ledger says now.

    A month closes as the 8th of the next one begins. Labels are taken as they
    are, null included; rows without a date belong to no month. Rows that moved
    to another month count in the old one at its close and in the new one now.
    Takes :func:`row_history` and reads it once.
    """
    month = F.trunc("date", "month")
    close = F.date_add(F.add_months(month, 1), CLOSING_DAY - 1).cast("timestamp_ntz")
    dated = history.filter("op <> 'delete' AND date IS NOT NULL").select(
        month.alias("month"),
        "trx_type",
        "value",
        ((F.col("valid_from") <= close) & (F.col("valid_to").isNull() | (F.col("valid_to") > close))).alias("_closed"),
        F.col("valid_to").isNull().alias("_now"),
    )

    def totals(held: str, name: str):
        value = F.coalesce(F.sum(F.when(F.col(held), F.col("value"))), F.lit(0)).cast(S.SUM_MONEY)
        return F.count_if(held).alias(f"rows_{name}"), value.alias(f"value_{name}")

    return dated.filter("_closed OR _now").groupBy("month", "trx_type").agg(*totals("_closed", "at_close"), *totals("_now", "now"))


# Reference SQL (DuckDB dialect) over the views ledger_raw and ledger_changes.
LEDGER_ROW_HISTORY_SQL = """
WITH versions AS (
  SELECT seq, 'load' AS op, member, date, trx_type, device, value, discount, loaded_at, NULL AS change_id FROM ledger_raw
  UNION ALL
  SELECT DISTINCT ON (change_id) seq, op,
         CASE WHEN op <> 'delete' THEN member END, CASE WHEN op <> 'delete' THEN date END,
         CASE WHEN op <> 'delete' THEN trx_type END, CASE WHEN op <> 'delete' THEN device END,
         CASE WHEN op <> 'delete' THEN value END, CASE WHEN op <> 'delete' THEN discount END,
         loaded_at, change_id
  FROM ledger_changes
),
dated AS (
  SELECT *, ROW_NUMBER() OVER w AS version, MAX(loaded_at) OVER (w ROWS UNBOUNDED PRECEDING) AS valid_from
  FROM versions WINDOW w AS (PARTITION BY seq ORDER BY op <> 'load', loaded_at, change_id)
)
SELECT seq, version, op, member, date, trx_type, device, value, discount, loaded_at, valid_from,
       LEAD(valid_from) OVER (PARTITION BY seq ORDER BY version) AS valid_to
FROM dated
"""

RESTATED_MONTHS_SQL = f"""
WITH history AS ({LEDGER_ROW_HISTORY_SQL}),
closed AS (
  SELECT date_trunc('month', date) AS month, trx_type, value FROM history
  WHERE op <> 'delete' AND valid_from <= date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 7 DAY
    AND (valid_to IS NULL OR valid_to > date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 7 DAY)
),
today AS (SELECT date_trunc('month', date) AS month, trx_type, value FROM ({MERGE_LEDGER_CHANGES_SQL}) WHERE date IS NOT NULL),
both_ledgers AS (
  SELECT month, trx_type, 1 AS closed, 0 AS today, value AS closed_value, NULL AS value FROM closed
  UNION ALL SELECT month, trx_type, 0, 1, NULL, value FROM today
)
SELECT CAST(month AS DATE) AS month, trx_type, CAST(SUM(closed) AS BIGINT) AS rows_at_close,
       CAST(COALESCE(SUM(closed_value), 0) AS DECIMAL(38,2)) AS value_at_close,
       CAST(SUM(today) AS BIGINT) AS rows_now, CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,2)) AS value_now
FROM both_ledgers GROUP BY ALL
"""
