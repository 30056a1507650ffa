"""Batch jobs with their reads and writes, runnable from the command line.

Each job reads its inputs with declared schemas, checks required columns
before any work, and writes Parquet tables. Whole-table outputs are replaced
with Spark's overwrite commit (a rerun after a stop leaves one complete
table). Jobs that update a stored table in place first write the new contents
to a staging table beside it, and only then replace the stored table from it;
a restart, also in another session, completes a replacement that was cut off.

Usage::

    python -m punchcard.plans.jobs features --input clean.parquet --output prepared.parquet
"""

from __future__ import annotations

import argparse
import dataclasses
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard import schema as S
from punchcard.operators import changes, cleaning, codes, corrections, features, history, purchases
from punchcard.plans import nightly, pipelines
from punchcard.session import build_session, checkpoint_root
from punchcard.sources import (
    read_changes,
    read_clean,
    read_corrections,
    read_declared,
    read_raw,
    table_complete,
    write_table,
)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Complete a replacement of the table at ``path`` that an earlier run left half done.

    Overwriting clears the table before it writes, so only a table without its
    success mark was cut off, and the newest complete staging table holds what
    it should be. A table that is complete is left alone: it may have newer rows.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(staging_folder(path))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if table_complete(spark, path) or not fs.exists(folder):
        return
    staged = sorted(status.getPath().toString() for status in fs.listStatus(folder))
    complete = [table for table in staged if table_complete(spark, table)]
    if complete:
        write_table(spark.read.parquet(complete[-1]), path)


def staging_folder(path: str) -> str:
    """Where replacements of the table at ``path`` wait: beside it, so that any later session finds them."""
    return f"{path.rstrip('/')}.replacements"


def replace_in_place(spark: SparkSession, build: Callable[[], DataFrame], path: str) -> None:
    """Replace the stored table at ``path`` with ``build()`` so that a stop at any point loses nothing.

    The new contents are written to a staging table of this run first and only
    then over the stored one. A run that finds the stored table cut off
    completes it before it builds anew from it.
    """
    finish_replacement(spark, path)
    staging = f"{staging_folder(path)}/{time.time_ns():020d}"
    write_table(build(), staging)
    write_table(spark.read.parquet(staging), path)
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staging)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def run_clean_job(spark: SparkSession, raw_path: str, clean_path: str, codes_path: str | None = None) -> None:
    """Raw export to clean ledger (and optionally the stored code table)."""
    raw = read_raw(spark, raw_path)
    table = codes.member_code_table(raw)
    write_table(codes.pseudonymize(cleaning.recode_devices(cleaning.exclude_types(raw)), table), clean_path)
    if codes_path:
        write_table(table, codes_path)


def run_feature_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold=S.DEFAULT_THRESHOLD,
    top_up: str = "running_min",
) -> None:
    """Clean ledger to prepared ledger."""
    clean = read_clean(spark, input_path)
    write_table(features.ledger_features(clean, threshold, top_up), output_path)


def run_validation_job(spark: SparkSession, raw_path: str, valid_path: str, quarantine_path: str) -> None:
    """Split the raw export into validated rows and quarantined rows with a reason."""
    raw = read_raw(spark, raw_path)
    write_table(cleaning.valid_rows(raw), valid_path)
    write_table(cleaning.quarantined_rows(raw), quarantine_path)


def run_raw_to_prepared(
    spark: SparkSession,
    raw_path: str,
    quarantine_path: str,
    clean_path: str,
    prepared_path: str,
    threshold=S.DEFAULT_THRESHOLD,
) -> None:
    """Quarantine invalid rows, write the clean ledger, then the prepared ledger from it."""
    raw = read_raw(spark, raw_path)
    write_table(cleaning.quarantined_rows(raw), quarantine_path)
    write_table(pipelines.clean_from_raw(raw), clean_path)
    clean = read_declared(spark, clean_path, S.CLEAN_SCHEMA, "clean ledger")
    write_table(features.ledger_features(clean, threshold), prepared_path)


def run_merge_changes_job(spark: SparkSession, raw_path: str, changes_path: str) -> None:
    """Merge the change feed into the stored raw ledger in place (upserts and deletes)."""
    def merged() -> DataFrame:
        return changes.merge_changes(read_raw(spark, raw_path), read_changes(spark, changes_path))

    replace_in_place(spark, merged, raw_path)


def run_refresh_after_changes(
    spark: SparkSession,
    raw_path: str,
    changes_path: str,
    quarantine_path: str,
    clean_path: str,
    prepared_path: str,
) -> None:
    """Merge the feed into the raw ledger, then rewrite the clean and prepared ledgers.

    The merge is idempotent, so a restart simply runs both steps again.
    """
    run_merge_changes_job(spark, raw_path, changes_path)
    run_raw_to_prepared(spark, raw_path, quarantine_path, clean_path, prepared_path)


def run_apply_corrections_job(
    spark: SparkSession, clean_path: str, corrections_path: str, output_path: str, quarantine_path: str
) -> None:
    """Write the corrected clean ledger and quarantine corrections that name no row."""
    clean = read_clean(spark, clean_path)
    fixes = read_corrections(spark, corrections_path)
    write_table(corrections.apply_corrections(clean, fixes), output_path)
    write_table(corrections.dangling_corrections(clean, fixes), quarantine_path)


def run_refresh_after_corrections(
    spark: SparkSession, prepared_path: str, clean_path: str, corrections_path: str
) -> None:
    """Replace only corrected members' rows of the stored prepared ledger."""
    def refreshed() -> DataFrame:
        prepared = spark.read.parquet(prepared_path)
        clean = read_clean(spark, clean_path)
        fixes = read_corrections(spark, corrections_path)
        return pipelines.refresh_after_corrections(prepared, clean, fixes)

    replace_in_place(spark, refreshed, prepared_path)


def run_extend_codes_job(spark: SparkSession, codes_path: str, changes_path: str) -> None:
    """Append codes for members first seen in the feed; stored codes are never rewritten.

    Rerunning with the same feed appends nothing, since its members now exist.
    """
    checkpoint_root(spark)
    existing = spark.read.parquet(codes_path).select("member", "ordinal", "code")
    fresh = codes.new_member_codes(existing, read_changes(spark, changes_path))
    # Materialise before appending: the new codes are computed from the very
    # table they are appended to.
    fresh = fresh.checkpoint(eager=True)
    stored = fresh.withColumn("first_seq", F.lit(None).cast("bigint"))
    stored.write.mode("append").parquet(codes_path)


def run_history_job(spark: SparkSession, raw_path: str, changes_path: str, output_path: str) -> None:
    """Write every version of every raw row with the time it was in force."""
    write_table(history.row_history(read_raw(spark, raw_path), read_changes(spark, changes_path)), output_path)


def run_purchase_history_job(spark: SparkSession, clean_path: str, output_path: str) -> None:
    """Write each purchase with what was known at it and what followed."""
    write_table(purchases.purchase_history_features(read_clean(spark, clean_path)), output_path)


def run_forecast_job(spark: SparkSession, clean_path: str, output_path: str, error_path: str) -> None:
    """Write members' expected purchases, and the backtest's error beside that of the mean."""
    write_table(purchases.member_purchase_forecast(read_clean(spark, clean_path)), output_path)
    write_table(purchases.forecast_error(spark.read.parquet(output_path)), error_path)


# Jobs that take only paths: their function and the options that name its paths, in order.
PATH_JOBS = {
    "validate": (run_validation_job, ["raw", "valid", "quarantine"]),
    "prepare": (run_raw_to_prepared, ["raw", "quarantine", "clean", "prepared"]),
    "merge-changes": (run_merge_changes_job, ["raw", "changes"]),
    "refresh-after-changes": (run_refresh_after_changes, ["raw", "changes", "quarantine", "clean", "prepared"]),
    "apply-corrections": (run_apply_corrections_job, ["clean", "corrections", "output", "quarantine"]),
    "refresh-after-corrections": (run_refresh_after_corrections, ["prepared", "clean", "corrections"]),
    "extend-codes": (run_extend_codes_job, ["codes", "changes"]),
    "history": (run_history_job, ["raw", "changes", "output"]),
    "purchase-history": (run_purchase_history_job, ["clean", "output"]),
    "forecast": (run_forecast_job, ["clean", "output", "error"]),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="punchcard-jobs", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    feat = sub.add_parser("features", help="clean ledger to prepared ledger")
    feat.add_argument("--input", required=True)
    feat.add_argument("--output", required=True)
    feat.add_argument("--threshold", default=S.DEFAULT_THRESHOLD)
    feat.add_argument("--top-up", default="running_min", choices=["running_min", "min_amount"])
    clean = sub.add_parser("clean", help="raw export to clean ledger")
    clean.add_argument("--input", required=True)
    clean.add_argument("--output", required=True)
    clean.add_argument("--codes")
    nights = sub.add_parser("nightly", help="change feed to prepared ledger, with a log of every step")
    for field in dataclasses.fields(nightly.LedgerPaths):
        nights.add_argument(f"--{field.name}", required=True)
    nights.add_argument("--threshold", default=S.DEFAULT_THRESHOLD)
    for name, (job, paths) in PATH_JOBS.items():
        command = sub.add_parser(name, help=job.__doc__.splitlines()[0])
        for path in paths:
            command.add_argument(f"--{path}", required=True)
    args = parser.parse_args(argv)
    spark = build_session()
    checkpoint_root(spark)
    if args.job == "features":
        run_feature_job(spark, args.input, args.output, args.threshold, args.top_up)
    elif args.job == "clean":
        run_clean_job(spark, args.input, args.output, args.codes)
    elif args.job == "nightly":
        paths = nightly.LedgerPaths(*[getattr(args, field.name) for field in dataclasses.fields(nightly.LedgerPaths)])
        nightly.run_log(spark, paths.log, nightly.run_nightly(spark, paths, args.threshold)).orderBy("step_no").show()
    else:
        job, paths = PATH_JOBS[args.job]
        job(spark, *[getattr(args, path) for path in paths])


if __name__ == "__main__":
    main()
