"""Exact duplicates: combine equal texts in stages that no hot text can overload.

Equal texts meet in three steps: within each task (Spark's map-side
aggregation), then within salted digest groups, so that copies of one text
spread over ``SALTS`` tasks, and last among the salt winners, of which a text
has at most ``SALTS``. The text itself is a grouping key at each step, so two
texts are only ever merged when their whole contents are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm.tables import read_table

SALTS = 16

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_text(text: Column) -> Column:
    """Text as compared: A-Z in lower case, null as empty, all else unchanged."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def salted(docs: DataFrame) -> DataFrame:
    """Identity, normal text, its SHA-256 and a salt that spreads copies of one text."""
    return (
        docs.select("doc_id", normal_text(F.col("text")).alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    )


def text_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: text_sha256, keep_id (largest doc_id) and group_size."""
    in_salts = (
        salted(docs)
        .groupBy("text_sha256", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return (
        in_salts.groupBy("text_sha256", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("content")
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Label every document with the copy that stays.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, keep_id, group_size, kept, text_sha256. Texts are
    equal when identical after lower-casing A-Z; null counts as empty, so null
    and empty texts form one group. The largest doc_id of a group stays. A null
    doc_id is smaller than any other; rows that repeat the kept doc_id are all
    marked kept. An empty table gives an empty result.
    """
    # Groups of two or more go out once per salt, so that the many rows of a hot
    # text are matched in SALTS tasks; a document without a group is its own.
    groups = (
        text_groups(docs)
        .filter("group_size > 1")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    return (
        salted(docs)
        .drop("content")
        .join(groups, ["text_sha256", "salt"], "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
            F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The input rows that stay, one per distinct text, with all their columns."""
    # One pair of keys for the join and for repeated rows, so that texts move once here.
    keys = ["_keep_id", "_keep_sha"]

    def key(doc_id: str) -> Column:
        return F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("_keep_id")

    kept = text_groups(docs).select(key("keep_id"), F.col("text_sha256").alias("_keep_sha"))
    marked = docs.select(F.struct("*").alias("row"), key("doc_id"), F.sha2(normal_text(F.col("text")), 256).alias("_keep_sha"))
    return marked.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate labels of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))


# Reference SQL (DuckDB dialect) over the view documents.
DOCUMENT_EXACT_DUPLICATES_SQL = f"""
WITH d AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), '{UPPER}', '{LOWER}')) AS text_sha256 FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM d WINDOW same AS (PARTITION BY text_sha256)
"""
