"""Column names, labels and declared schemas of the loyalty ledger tables.

Every reader in :mod:`punchcard.sources` applies one of these schemas instead of
trusting whatever a Parquet footer says, so a drifted export fails loudly at
the scan rather than deep inside a window.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(38, 2)

# Transaction type labels, exact spelling. Sorting them as text gives the
# order of events within one member-day: activation, purchase, redemption.
ACTIVATION = "Activation"
PURCHASE = "Purchase"
REDEMPTION = "Redemption"
RETURN = "Return"
TRX_TYPES = (ACTIVATION, PURCHASE, REDEMPTION, RETURN)

# Device labels, exact spelling. The till exports the first three; cleaning
# merges "Loyalty" into "Payment" and "Financial Voucher" into "Loyalty Voucher".
PAYMENT = "Payment"
LOYALTY = "Loyalty"
FINANCIAL_VOUCHER = "Financial Voucher"
LOYALTY_VOUCHER = "Loyalty Voucher"
DEVICES = (PAYMENT, LOYALTY, FINANCIAL_VOUCHER, LOYALTY_VOUCHER)
DEVICE_RECODING = {LOYALTY: PAYMENT, FINANCIAL_VOUCHER: LOYALTY_VOUCHER}

# Share of the gross price a discount must reach to set p_discount.
DEFAULT_THRESHOLD = "0.1"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("member", T.LongType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("trx_type", T.StringType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("value", MONEY, True),
        T.StructField("discount", MONEY, True),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("member", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("trx_type", T.StringType(), False),
        T.StructField("device", T.StringType(), False),
        T.StructField("value", MONEY, False),
        T.StructField("discount", MONEY, False),
    ]
)

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("member", T.LongType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("trx_type", T.StringType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("value", MONEY, True),
        T.StructField("discount", MONEY, True),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
)

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("corr_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("new_date", T.DateType(), True),
        T.StructField("new_value", MONEY, True),
        T.StructField("issued_at", T.TimestampNTZType(), False),
        T.StructField("reason", T.StringType(), True),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Columns the feature job adds, in output order.
FEATURE_COLUMNS = [
    "voucher_act",
    "voucher_red",
    "voucher_cumsum",
    "delta_a",
    "delta_p",
    "p_v_red",
    "p_v_miss",
    "p_v_empty",
    "p_discount",
]
PREPARED_COLUMNS = CLEAN_COLUMNS + FEATURE_COLUMNS
