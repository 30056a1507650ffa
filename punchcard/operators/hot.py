"""Hot members: histories too long for one task, processed in bounded chunks.

Per-member windows put a member's whole history into one task. A shared house
card can hold a large share of all rows, so members with more than
``HOT_ROWS`` rows take a different path:

1. Orphan redemptions are found with a join to the member-days that have a
   purchase (one row per hot member and day, bounded by the calendar).
2. Rows are grouped into chunks: one per member, day and type, and where such
   a group has more than ``CHUNK_ROWS`` rows, ``GROUP_PARTS`` chunks of about
   equal size between quantiles of its ``seq``. Chunks follow member order
   whatever the order of ``seq``, and a member has at most ``GROUP_PARTS`` per
   calendar day and type. Windows run inside chunks.
3. One summary row per chunk (its voucher total, lowest running sum, largest
   spend, first movement) goes through a second, small window per member that
   turns chunk totals into offsets and looks ahead to the next chunk.
4. The chunk results join back to the rows and complete each row's running
   sum, member minimum and look-aheads exactly.

The result has the columns of :func:`punchcard.operators.features.plain_stage`
and equals it row for row; only the work is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.functions import columns as C

# Members with more rows than this are split into chunks.
HOT_ROWS = 2_000_000
# A member's rows of one day and type are one chunk up to this many rows, and GROUP_PARTS chunks beyond.
CHUNK_ROWS = 1_000_000
GROUP_PARTS = 100
# Expected sampled rows of a member exactly at the threshold when detecting hot members.
SAMPLE_HITS = 2_000
# Largest lookup table (hot members, or their purchase days) broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000

CHUNK_KEY = ["member", "date", "trx_type", "_blk"]


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count shows it has at most ``limit`` rows.

    Beyond the limit the plain DataFrame is returned and the join shuffles,
    with adaptive execution splitting skewed partitions.
    """
    return F.broadcast(df) if df.count() <= limit else df


def hot_members(ledger: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame | None:
    """Members with roughly more than ``hot_rows`` rows, or None when there are none.

    Both paths give the same rows, so the split only needs to be about right.
    For large thresholds the count runs on a fixed-seed sample of the member
    column that expects ``SAMPLE_HITS`` rows from a member at the threshold,
    and a member is taken as hot from half that many sampled rows; small
    thresholds count exactly. The count combines map-side; there are at most
    ``rows / hot_rows`` hot members, and the list is broadcast only when a
    count confirms it is small.
    """
    members = ledger.select("member")
    fraction = min(1.0, SAMPLE_HITS / max(hot_rows, 1))
    if fraction < 1.0:
        members = members.sample(fraction=fraction, seed=17)
        cut = SAMPLE_HITS / 2
    else:
        cut = hot_rows
    counts = members.groupBy("member").agg(F.count(F.lit(1)).alias("_n"))
    heavy = counts.filter(F.col("_n") > cut).select("member")
    n = heavy.count()
    if n == 0:
        return None
    return F.broadcast(heavy) if n <= MAX_BROADCAST_ROWS else heavy


def drop_orphans_by_join(ledger: DataFrame, days_are_few: bool = False) -> DataFrame:
    """Remove redemptions without a purchase by the member that day, via a join.

    The member-day table has one row per member and day with a purchase. When
    ``days_are_few`` (hot members only: hot members times calendar days) it is
    broadcast after a count confirms its size; otherwise adaptive execution
    picks the join at run time and splits a skewed member-day partition.
    """
    purchase_days = (
        ledger.filter(C.is_type(S.PURCHASE))
        .select("member", "date")
        .distinct()
        .withColumn("_has_p", F.lit(True))
    )
    if days_are_few:
        purchase_days = broadcast_if_small(purchase_days)
    flagged = ledger.join(purchase_days, ["member", "date"], "left")
    orphan = C.is_type(S.REDEMPTION) & F.col("_has_p").isNull()
    return flagged.filter(~orphan).drop("_has_p")


def with_chunks(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Number the chunks within each member, day and type as ``_blk``, ascending with ``seq``."""
    group = ["member", "date", "trx_type"]
    large = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > chunk_rows).select(*group)
    groups = large.count()
    if not groups:
        return rows.withColumn("_blk", F.lit(0))
    few = groups <= MAX_BROADCAST_ROWS // GROUP_PARTS
    shares = [k / GROUP_PARTS for k in range(1, GROUP_PARTS)]
    cuts = (
        rows.select(*group, "seq")
        .join(F.broadcast(large) if few else large, group, "left_semi")
        .groupBy(*group)
        .agg(F.percentile_approx("seq", shares, 10 * GROUP_PARTS).alias("_cuts"))
    )
    passed = F.size(F.filter("_cuts", lambda cut: cut < F.col("seq")))
    return (
        rows.join(F.broadcast(cuts) if few else cuts, group, "left")
        .withColumn("_blk", F.when(F.col("_cuts").isNull(), 0).otherwise(passed))
        .drop("_cuts")
    )


def chunked_stage(ledger: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Window results of the feature job for hot members, computed chunk by chunk."""
    kept = drop_orphans_by_join(ledger.select(*S.CLEAN_COLUMNS), days_are_few=True)
    x = with_chunks(kept, chunk_rows).withColumn("_a", C.voucher_amount())
    inside = Window.partitionBy(*CHUNK_KEY).orderBy("seq")
    local = x.withColumns(
        {"_lr": F.sum("_a").over(C.running(inside)), "_local_lead_a": F.lead("_a").over(inside)}
    ).withColumn("_local_low", F.min("_lr").over(C.running(inside)))

    # One row per chunk; grouped on the window's own partitioning, so no new exchange.
    chunks = local.groupBy(*CHUNK_KEY).agg(
        F.sum("_a").alias("_c_sum"),
        F.min("_lr").alias("_c_min_r"),
        F.min("_a").alias("_c_min_a"),
        F.min_by("_a", "seq").alias("_c_first_a"),
    )
    across = Window.partitionBy("member").orderBy("date", "trx_type", "_blk")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumns(
        {
            "_off": F.coalesce(F.sum("_c_sum").over(before), F.lit(0).cast(S.SUM_MONEY)),
            "_next_first_a": F.lead("_c_first_a").over(across),
            "_next_p_chunk_day": F.expr(
                f"lead(CASE WHEN trx_type = '{S.PURCHASE}' THEN date END) IGNORE NULLS "
                "OVER (PARTITION BY member ORDER BY date, trx_type, _blk)"
            ),
            "_next_nr_chunk_day": F.expr(
                f"lead(CASE WHEN trx_type <> '{S.REDEMPTION}' THEN date END) IGNORE NULLS "
                "OVER (PARTITION BY member ORDER BY date, trx_type, _blk)"
            ),
            "_low_ma": F.min("_c_min_a").over(C.whole(across)),
        }
    )
    chunk_low = F.min(F.col("_off") + F.col("_c_min_r"))
    chunks = chunks.withColumns(
        {"_low_rm": chunk_low.over(C.whole(across)), "_low_before": chunk_low.over(before)}
    )

    joined = local.join(
        chunks.select(
            *CHUNK_KEY, "_off", "_next_first_a", "_next_p_chunk_day", "_next_nr_chunk_day",
            "_low_rm", "_low_ma", "_low_before",
        ),
        CHUNK_KEY,
    )
    # Inside a chunk all rows share day and type, so the next row (when there
    # is one in the chunk) is on the same day and of the same type.
    not_last = F.col("_local_lead_a").isNotNull()
    return joined.select(
        *S.CLEAN_COLUMNS,
        "_a",
        F.coalesce("_local_lead_a", "_next_first_a").alias("_lead_a"),
        (F.col("_off") + F.col("_lr")).alias("_r"),
        "_low_rm",
        "_low_ma",
        F.least(F.col("_off") + F.col("_local_low"), "_low_before").alias("_low_so_far"),
        F.when(not_last & C.is_type(S.PURCHASE), F.col("date"))
        .otherwise(F.col("_next_p_chunk_day"))
        .alias("_next_p_day"),
        F.when(not_last & ~C.is_type(S.REDEMPTION), F.col("date"))
        .otherwise(F.col("_next_nr_chunk_day"))
        .alias("_next_nr_day"),
    )


def chunked_positions(ledger: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Position in member order and member row count for hot members, chunk by chunk."""
    local = with_chunks(ledger, chunk_rows).withColumn("_rn", F.row_number().over(Window.partitionBy(*CHUNK_KEY).orderBy("seq")))
    chunks = local.groupBy(*CHUNK_KEY).agg(F.count(F.lit(1)).alias("_c_n"))
    across = Window.partitionBy("member").orderBy("date", "trx_type", "_blk")
    chunks = chunks.select(
        *CHUNK_KEY,
        F.coalesce(F.sum("_c_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c_n").over(C.whole(across)).alias("member_rows"),
    )
    return local.join(chunks, CHUNK_KEY).select(
        *S.CLEAN_COLUMNS,
        (F.col("_off") + F.col("_rn")).cast("int").alias("position"),
        F.col("member_rows").cast("bigint").alias("member_rows"),
    )


def member_running_sums(
    ledger: DataFrame, sums: dict, hot_rows: int = HOT_ROWS, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """``ledger`` with a running sum in member order for each ``name: expression``.

    Ordinary members get one window; hot members are summed inside chunks and
    shifted by the totals of the chunks before them, so no task holds a whole
    hot history. Both paths give the same sums.
    """
    vals = {f"_v_{name}": expr for name, expr in sums.items()}
    x = ledger.withColumns(vals)
    cols = ledger.columns
    heavy = hot_members(ledger, hot_rows)
    if heavy is None:
        return _plain_running(x, sums).select(*cols, *sums)
    normal = x.join(heavy, "member", "left_anti")
    crowded = x.join(heavy, "member", "left_semi")
    return (
        _plain_running(normal, sums)
        .select(*cols, *sums)
        .unionByName(_chunked_running(crowded, sums, chunk_rows).select(*cols, *sums))
    )


def _plain_running(x: DataFrame, sums: dict) -> DataFrame:
    w = C.running(C.member_window())
    return x.withColumns({name: F.sum(f"_v_{name}").over(w) for name in sums})


def _chunked_running(x: DataFrame, sums: dict, chunk_rows: int) -> DataFrame:
    x = with_chunks(x, chunk_rows)
    inside = C.running(Window.partitionBy(*CHUNK_KEY).orderBy("seq"))
    local = x.withColumns({f"_l_{name}": F.sum(f"_v_{name}").over(inside) for name in sums})
    chunks = local.groupBy(*CHUNK_KEY).agg(*[F.sum(f"_v_{name}").alias(f"_c_{name}") for name in sums])
    before = Window.partitionBy("member").orderBy("date", "trx_type", "_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = chunks.select(
        *CHUNK_KEY,
        *[F.coalesce(F.sum(f"_c_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums],
    )
    joined = local.join(offsets, CHUNK_KEY)
    return joined.withColumns({name: F.col(f"_o_{name}") + F.col(f"_l_{name}") for name in sums})


def member_totals_before(
    ledger: DataFrame, sums: dict, peaks: dict, heavy: DataFrame | None, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """``ledger`` with the sum or greatest value of expressions over each row's earlier rows, in member order.

    ``sums`` and ``peaks`` name the expressions; without earlier rows a sum is
    0 and a peak null. ``heavy`` are the members to take chunk by chunk (see
    :func:`hot_members`): a chunk's rows see their own chunk, and the totals of
    the chunks before it.
    """
    cols = ledger.columns
    x = ledger.withColumns({f"_v_{name}": expr for name, expr in (sums | peaks).items()})
    if heavy is None:
        return _plain_before(x, sums, peaks).select(*cols, *sums, *peaks)
    normal = _plain_before(x.join(heavy, "member", "left_anti"), sums, peaks)
    crowded = _chunked_before(x.join(heavy, "member", "left_semi"), sums, peaks, chunk_rows)
    return normal.select(*cols, *sums, *peaks).unionByName(crowded.select(*cols, *sums, *peaks))


def _totals(sums: dict, peaks: dict, source: str, over) -> dict:
    found = {name: F.coalesce(F.sum(f"{source}{name}").over(over), F.lit(0)) for name in sums}
    return found | {name: F.max(f"{source}{name}").over(over) for name in peaks}


def _plain_before(x: DataFrame, sums: dict, peaks: dict) -> DataFrame:
    return x.withColumns(_totals(sums, peaks, "_v_", C.member_window().rowsBetween(Window.unboundedPreceding, -1)))


def _chunked_before(x: DataFrame, sums: dict, peaks: dict, chunk_rows: int) -> DataFrame:
    x = with_chunks(x, chunk_rows)
    inside = Window.partitionBy(*CHUNK_KEY).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = x.withColumns({f"_l_{name}": total for name, total in _totals(sums, peaks, "_v_", inside).items()})
    chunks = local.groupBy(*CHUNK_KEY).agg(
        *[F.sum(f"_v_{name}").alias(f"_c_{name}") for name in sums], *[F.max(f"_v_{name}").alias(f"_c_{name}") for name in peaks]
    )
    across = Window.partitionBy("member").orderBy("date", "trx_type", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = _totals(sums, peaks, "_c_", across)
    offsets = chunks.select(*CHUNK_KEY, *[total.alias(f"_o_{name}") for name, total in before.items()])
    joined = local.join(offsets, CHUNK_KEY)
    added = {name: F.col(f"_o_{name}") + F.col(f"_l_{name}") for name in sums}
    return joined.withColumns(added | {name: F.greatest(f"_o_{name}", f"_l_{name}") for name in peaks})
