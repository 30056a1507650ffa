"""Chunked processing of hot members gives exactly the plain per-member results."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import assert_same_rows
from ledgers import EDGES, GOLDEN, clean_frame
from punchcard.operators import codes, features, hot
from punchcard.sources import read_clean, table_path


def test_chunked_features_equal_plain_features(spark, sf001):
    clean = read_clean(spark, table_path(sf001, "ledger_clean"))
    for top_up in ("running_min", "min_amount"):
        plain = features.ledger_features(clean, top_up=top_up).toPandas()
        # Tiny thresholds force many members through the chunked path and
        # split their days into several chunks.
        chunked = features.ledger_features(clean, top_up=top_up, hot_rows=30, chunk_rows=5).toPandas()
        assert_same_rows(chunked, plain, top_up)


def test_chunked_variants_and_balances_equal_plain(spark, sf001):
    clean = read_clean(spark, table_path(sf001, "ledger_clean"))
    assert_same_rows(
        features.feature_variants(clean, hot_rows=50, chunk_rows=3).toPandas(),
        features.feature_variants(clean).toPandas(),
        "variants",
    )
    assert_same_rows(
        features.member_balances(clean, hot_rows=50, chunk_rows=2).toPandas(),
        features.member_balances(clean).toPandas(),
        "balances",
    )


def test_chunks_stay_small_whatever_the_order_of_seq(spark):
    # Made up: one member with 300 rows a day, seq shuffled over the days, and one huge seq.
    rows = spark.range(3000).select(
        F.when(F.col("id") == 7, F.lit(10**17)).otherwise(F.col("id") * 7919 % 3000).alias("seq"),
        F.lit("M").alias("member"),
        F.date_add(F.lit("2018-01-01"), (F.col("id") % 10).cast("int")).alias("date"),
        F.lit("Purchase").alias("trx_type"),
    )
    sizes = hot.with_chunks(rows, chunk_rows=50).groupBy(*hot.CHUNK_KEY).count().toPandas()["count"]
    assert sizes.sum() == 3000 and sizes.max() <= 10 and len(sizes) <= 10 * hot.GROUP_PARTS
    assert hot.with_chunks(rows, chunk_rows=300).groupBy(*hot.CHUNK_KEY).count().count() == 10


def test_ranks_are_exact_with_one_huge_key(spark):
    keys = spark.range(2000).select(F.when(F.col("id") == 3, F.lit(10**17)).otherwise(F.col("id") * 3).alias("key"))
    ranked = codes.rank_by_key(keys, "key", max_buckets=20).orderBy("key").toPandas()
    assert ranked["ordinal"].tolist() == list(range(1, 2001)) and (ranked["rank_total"] == 2000).all()


def test_every_member_hot_on_the_golden_rows(spark):
    rows = clean_frame(spark, GOLDEN + EDGES)
    assert_same_rows(
        features.ledger_features(rows, hot_rows=0, chunk_rows=1).toPandas(),
        features.ledger_features(rows).toPandas(),
        "all hot",
    )


def test_hot_member_detection(spark, sf001):
    clean = read_clean(spark, table_path(sf001, "ledger_clean"))
    assert hot.hot_members(clean, hot_rows=10**9) is None
    top = hot.hot_members(clean, hot_rows=900).collect()
    assert len(top) >= 1


def test_chunked_positions_equal_plain_positions(spark, sf001):
    from punchcard.operators import profiling

    clean = read_clean(spark, table_path(sf001, "ledger_clean"))
    assert_same_rows(
        profiling.order_ledger(clean, hot_rows=40, chunk_rows=3).toPandas(),
        profiling.order_ledger(clean).toPandas(),
        "positions",
    )


def test_chunked_running_sums_equal_one_window(spark):
    rows = clean_frame(spark, GOLDEN + EDGES)
    sums = {"spent": F.col("value"), "rows_so_far": F.lit(1)}
    plain = hot.member_running_sums(rows, sums).toPandas()
    # Every member hot, one seq per chunk: every row is its own chunk.
    chunked = hot.member_running_sums(rows, sums, hot_rows=0, chunk_rows=1).toPandas()
    assert_same_rows(chunked, plain, "running sums")
    assert set(plain.columns) == set(rows.columns) | set(sums)
