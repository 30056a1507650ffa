"""Member pseudonyms: first-appearance ordinals and zero-padded codes.

Every distinct card number gets ordinal 1..N in the order of its first ``seq``
and the code ``lpad(k, max(len(k), w - len(k)), '0')`` with ``w`` the number of
digits of N. Codes are pseudonyms, not anonymisation: they reveal order of
appearance and keep each member's history intact.

Ranking N members with one global ``row_number`` would put every member into a
single task. Instead members are bucketed between quantiles of their first
``seq``, numbered within each bucket in parallel, and shifted by the running
total of the bucket sizes. The bucket table has at most ``MAX_BUCKETS`` rows, so
the one place that runs in a single task, and the broadcast of the offsets, have
a fixed size bound whatever the data size.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.functions import columns as C
from punchcard.operators import cleaning

MAX_BUCKETS = 2000


def rank_by_key(
    df: DataFrame, key: str, tie: str | None = None, max_buckets: int = MAX_BUCKETS
) -> DataFrame:
    """Add ``ordinal`` 1..N by ascending ``key`` (then ``tie``) and ``rank_total`` = N.

    ``key`` must be an integral column and ``(key, tie)`` unique. One small
    action reads quantiles of the key, so that buckets hold about equally many
    rows however the keys lie; rows are then ranked inside buckets in parallel
    and the bucket offsets (at most ``max_buckets`` rows) are broadcast back.
    """
    shares = [k / max_buckets for k in range(1, max_buckets)]
    keyed = df.withColumn("_rank_key", F.col(key).cast("double"))
    cuts = keyed.approxQuantile("_rank_key", shares, 1 / (4 * max_buckets))
    if not cuts:
        return df.withColumns(
            {"ordinal": F.lit(None).cast("bigint"), "rank_total": F.lit(0).cast("bigint")}
        )
    order = [key] + ([tie] if tie else [])
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_rank_key", outputCol="_bucket").transform(keyed).drop("_rank_key")
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most max_buckets rows: this single-partition running total stays small.
    in_order = Window.orderBy("_bucket")
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "rank_total"
        ),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        bucketed.withColumn("_rn", within)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn("ordinal", (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_rn", "_offset")
    )


def first_appearances(raw: DataFrame) -> DataFrame:
    """Smallest seq of each non-null member among non-Return rows (map-side combined)."""
    return (
        cleaning.exclude_types(raw)
        .filter(F.col("member").isNotNull())
        .groupBy("member")
        .agg(F.min("seq").alias("first_seq"))
    )


def with_codes(ranked: DataFrame, width) -> DataFrame:
    """Add the padded ``code`` for ``ordinal`` given the digit width of N."""
    return ranked.withColumn("code", C.padded_code(F.col("ordinal"), width))


def member_code_table(raw: DataFrame) -> DataFrame:
    """Pseudonym dictionary: member, ordinal, code, first_seq."""
    ranked = rank_by_key(first_appearances(raw), "first_seq")
    return with_codes(ranked, C.digits(F.col("rank_total"))).select(
        "member", "ordinal", "code", "first_seq"
    )


def pseudonymize(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace ``member`` by its code; null members stay null.

    Each task hashes its share of the code table, one row a member, so the
    ledger is neither sorted nor kept in memory; adaptive execution splits a
    hot card's partition when skew-join handling is on.
    """
    lookup = codes.select(F.col("member").alias("_m"), F.col("code")).hint("shuffle_hash")
    cols = [F.col("code").alias("member") if c == "member" else F.col(c) for c in df.columns]
    return df.join(lookup, df["member"] == lookup["_m"], "left").select(*cols)


def clean_ledger(raw: DataFrame) -> DataFrame:
    """Raw export to clean ledger: drop exact 'Return' rows, merge devices, code members."""
    kept = cleaning.recode_devices(cleaning.exclude_types(raw))
    return pseudonymize(kept, member_code_table(raw))


def last_member_codes(codes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently assigned codes, by ordinal (never by padded text)."""
    return codes.orderBy(F.col("ordinal").desc()).limit(n).select("member", "ordinal", "code")


def extend_member_codes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Existing codes unchanged; members first seen in upserts get ordinals N+1, N+2, ...

    New members are ordered by their first change (loaded_at, then change_id)
    and padded to the existing width so old and new codes share one format.
    """
    existing = member_code_table(raw).select("member", "ordinal", "code")
    return existing.unionByName(new_member_codes(existing, changes))


def new_member_codes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Codes for members of upsert changes that ``existing`` does not know yet."""
    n_existing = existing.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    width = len(str(n_existing)) if n_existing else 1
    candidates = (
        cleaning.exclude_types(changes.filter(F.col("op") == "upsert"))
        .filter(F.col("member").isNotNull())
        .groupBy("member")
        .agg(F.min(F.struct("loaded_at", "change_id")).alias("_first"))
        .join(existing.select("member"), "member", "left_anti")
        .select(
            "member",
            F.unix_micros(F.col("_first.loaded_at").cast("timestamp")).alias("_key"),
            F.col("_first.change_id").alias("_tie"),
        )
    )
    ranked = rank_by_key(candidates, "_key", "_tie")
    shifted = ranked.withColumn("ordinal", (F.col("ordinal") + F.lit(n_existing)).cast("bigint"))
    return with_codes(shifted, F.lit(width)).select("member", "ordinal", "code")


# Reference SQL (DuckDB dialect) over the view ledger_raw.
MEMBER_CODE_TABLE_SQL = """
WITH firsts AS (
  SELECT member, MIN(seq) AS first_seq FROM ledger_raw
  WHERE member IS NOT NULL AND trx_type IS DISTINCT FROM 'Return' GROUP BY member
),
ranked AS (
  SELECT member, ROW_NUMBER() OVER (ORDER BY first_seq) AS ordinal, first_seq,
         length(CAST(COUNT(*) OVER () AS VARCHAR)) AS w FROM firsts
)
SELECT member, ordinal,
       lpad(CAST(ordinal AS VARCHAR), CAST(greatest(w - length(CAST(ordinal AS VARCHAR)),
            length(CAST(ordinal AS VARCHAR))) AS INTEGER), '0') AS code,
       first_seq
FROM ranked
"""

LAST_MEMBER_CODES_SQL = f"""
SELECT member, ordinal, code FROM ({MEMBER_CODE_TABLE_SQL}) ORDER BY ordinal DESC LIMIT 5
"""

CLEAN_LEDGER_SQL = f"""
WITH codes AS ({MEMBER_CODE_TABLE_SQL})
SELECT r.seq, c.code AS member, r.date, r.trx_type,
       CASE r.device WHEN 'Loyalty' THEN 'Payment' WHEN 'Financial Voucher' THEN 'Loyalty Voucher'
                     ELSE r.device END AS device,
       r.value, r.discount, r.loaded_at
FROM ledger_raw r LEFT JOIN codes c ON c.member = r.member
WHERE r.trx_type IS DISTINCT FROM 'Return'
"""

EXTEND_MEMBER_CODES_SQL = f"""
WITH codes AS ({MEMBER_CODE_TABLE_SQL}),
n AS (SELECT COUNT(*) AS n, length(CAST(COUNT(*) AS VARCHAR)) AS w FROM codes),
fresh AS (
  SELECT member, MIN((loaded_at, change_id)) AS first_change FROM ledger_changes
  WHERE op = 'upsert' AND member IS NOT NULL AND trx_type IS DISTINCT FROM 'Return'
    AND member NOT IN (SELECT member FROM codes)
  GROUP BY member
),
fresh_ranked AS (
  SELECT member, (SELECT n FROM n) + ROW_NUMBER() OVER (ORDER BY first_change) AS ordinal FROM fresh
)
SELECT member, ordinal, code FROM codes
UNION ALL
SELECT member, ordinal,
       lpad(CAST(ordinal AS VARCHAR), CAST(greatest((SELECT w FROM n) - length(CAST(ordinal AS VARCHAR)),
            length(CAST(ordinal AS VARCHAR))) AS INTEGER), '0')
FROM fresh_ranked
"""

VALUE_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_LEDGER_SQL}),
labels AS (
  SELECT 'raw' AS stage, 'trx_type' AS column_name, trx_type AS label FROM ledger_raw
  UNION ALL SELECT 'raw', 'device', device FROM ledger_raw
  UNION ALL SELECT 'clean', 'trx_type', trx_type FROM clean
  UNION ALL SELECT 'clean', 'device', device FROM clean
)
SELECT stage, column_name, label, COUNT(*) AS rows,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY stage, column_name) AS share
FROM labels GROUP BY stage, column_name, label
"""
