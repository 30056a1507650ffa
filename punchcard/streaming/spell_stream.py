"""Shopping spells kept up to date while raw rows arrive, however late.

Each micro-batch adds its purchases by member and day to a store that is
partitioned by member bucket, and writes the spells of the members it touched
anew; a member's latest spells count. A late row so lengthens or joins spells
that were written before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard import schema as S
from punchcard.operators import activity, tasks
from punchcard.streaming import common

BUCKETS = 256

DAY_SCHEMA = T.StructType(
    [
        T.StructField("member", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("spend", S.SUM_MONEY),
        T.StructField("bucket", T.IntegerType()),
    ]
)
SPELL_SCHEMA = T.StructType(
    [
        T.StructField("member", T.LongType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("spend", S.SUM_MONEY),
    ]
)


def spell_stream(spark: SparkSession, source: str, out: str | None = None, files_per_batch: int | None = None) -> str:
    """Process all raw rows available under ``source``; each seq counts once. Returns the output folder."""
    out = common.job_folder(spark, "spells", out)
    rows = common.stream_source(spark, source, S.RAW_SCHEMA, files_per_batch).dropDuplicates(["seq"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        days = activity.member_days(batch).withColumn("bucket", F.pmod(F.hash("member"), F.lit(BUCKETS)))
        folder = common.batch_folder(f"{out}/days", batch_id)
        days.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
        new = spark.read.schema(DAY_SCHEMA).parquet(folder)
        touched = [row.bucket for row in new.select("bucket").distinct().collect()]  # at most BUCKETS numbers
        # A batch that is tried again must not see later ones, and reads only the buckets it touched.
        stored = common.read_batches(spark, f"{out}/days", DAY_SCHEMA).filter(F.col("bucket").isin(touched) & (F.col("batch_id") <= batch_id))
        # The members are hashed: a merge join would put all stored days in order once more.
        known = tasks.spread(stored, stored.count(), "member").join(new.select("member").distinct().hint("shuffle_hash"), "member", "left_semi")
        common.write_batch(activity.shopping_spells(known), f"{out}/spells", batch_id)

    common.run_to_completion(activity.valid_purchases(rows).writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")
    return out


def current_spells(spark: SparkSession, out: str) -> DataFrame:
    """All members' spells as of the last batch."""
    return common.latest_per_key(common.read_batches(spark, f"{out}/spells", SPELL_SCHEMA), ["member"])
