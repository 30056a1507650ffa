"""End-to-end plans composed from the operators, as lazy DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from punchcard import schema as S
from punchcard.operators import cleaning, codes, corrections, features


def raw_to_prepared(raw: DataFrame, threshold=S.DEFAULT_THRESHOLD) -> DataFrame:
    """Validate, clean, pseudonymise and derive features from a raw export.

    Codes are counted over valid rows only, in seq order. Every feature depends
    only on a member's own rows and order, and codes map members one to one,
    so features are derived on card numbers and the codes joined on at the end:
    the ledger is shuffled once by member, and the code table is the only side
    that moves for the final join.
    """
    valid = cleaning.valid_rows(raw)
    kept = cleaning.recode_devices(cleaning.exclude_types(valid))
    prepared = features.ledger_features(kept, threshold)
    return codes.pseudonymize(prepared, codes.member_code_table(valid))


def clean_from_raw(raw: DataFrame) -> DataFrame:
    """The clean ledger of the valid raw rows (codes over valid rows only)."""
    return codes.clean_ledger(cleaning.valid_rows(raw))


def refresh_after_corrections(
    prepared: DataFrame, clean: DataFrame, fixes: DataFrame, threshold=S.DEFAULT_THRESHOLD
) -> DataFrame:
    """Prepared ledger brought up to date after corrections.

    Only members owning a corrected row are recomputed; every other member
    keeps its prepared rows, which is exact because each feature depends only
    on the member's own rows.
    """
    affected = corrections.corrected_members(clean, fixes)
    fixed = corrections.apply_corrections(clean.join(affected, "member", "left_semi"), fixes)
    recomputed = features.ledger_features(fixed.drop("corrected"), threshold)
    untouched = prepared.join(affected, "member", "left_anti")
    return untouched.select(*S.PREPARED_COLUMNS).unionByName(recomputed)
