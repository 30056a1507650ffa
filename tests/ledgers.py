"""Small invented ledgers for tests; every row is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from punchcard import schema as S

VOUCHER = S.LOYALTY_VOUCHER


def _row(seq, member, day, trx_type, value, discount, device=None):
    if device is None:
        device = S.PAYMENT if trx_type == S.PURCHASE else VOUCHER
    return (
        seq,
        member,
        dt.date.fromisoformat(day),
        trx_type,
        device,
        Decimal(str(value)).quantize(Decimal("0.01")),
        Decimal(str(discount)).quantize(Decimal("0.01")),
    )


A, P, R = S.ACTIVATION, S.PURCHASE, S.REDEMPTION

# Member M1: a same-day activation and redemption (2018-10-22) and an orphan
# redemption (2018-04-01) among ordinary purchases.
GOLDEN = [
    _row(1, "M1", "2018-01-10", P, 40, 0),
    _row(2, "M1", "2018-03-09", P, 90, 10),
    _row(3, "M1", "2018-03-09", R, -10, 0),
    _row(4, "M1", "2018-04-01", R, -5, 0),
    _row(5, "M1", "2018-05-15", P, 25.50, 0),
    _row(6, "M1", "2018-08-20", P, 70, 2),
    _row(7, "M1", "2018-10-22", A, 5, 0),
    _row(8, "M1", "2018-10-22", P, 60, 5),
    _row(9, "M1", "2018-10-22", R, -5, 0),
    _row(10, "M1", "2018-11-30", P, 15, 0),
    _row(11, "M1", "2018-12-01", A, 5, 0),
    _row(12, "M1", "2019-03-05", P, 30, 30),
    _row(13, "M1", "2019-04-02", P, 12, 0),
    _row(14, "M1", "2019-05-10", P, 80, 0),
    _row(15, "M1", "2019-06-01", P, 45, 15),
    _row(16, "M1", "2019-06-01", R, -5, 0),
]

# Expected output per kept seq: voucher_red, voucher_cumsum, delta_a, delta_p, true flags.
GOLDEN_EXPECTED = {
    1: (0, 10, None, 58, {"p_v_miss"}),
    2: (-10, 10, None, 67, {"p_v_red", "p_discount"}),
    5: (0, 0, None, 97, {"p_v_empty"}),
    6: (0, 0, None, 63, {"p_v_empty"}),
    7: (0, 5, 0, None, set()),
    8: (-5, 5, None, 39, {"p_v_red"}),
    10: (0, 0, None, 95, {"p_v_empty"}),
    11: (0, 5, 94, None, set()),
    12: (0, 5, None, 28, {"p_v_miss", "p_discount"}),
    13: (0, 5, None, 38, {"p_v_miss"}),
    14: (0, 5, None, 22, {"p_v_miss"}),
    15: (-5, 5, None, None, {"p_v_red", "p_discount"}),
}

# Edge-case members A..I: top-up rules, positional attachment, consecutive
# activations, zero and negative gross, orphans only, identical rows, cents.
EDGES = [
    _row(17, "A", "2020-01-01", P, 30, 0),
    _row(18, "A", "2020-01-01", R, -10, 0),
    _row(19, "A", "2020-01-02", P, 30, 0),
    _row(20, "A", "2020-01-02", R, -10, 0),
    _row(21, "A", "2020-01-03", P, 30, 0),
    _row(22, "B", "2020-01-01", A, 10, 0),
    _row(23, "B", "2020-01-02", P, 30, 0),
    _row(24, "B", "2020-01-02", R, -10, 0),
    _row(25, "B", "2020-01-03", P, 30, 0),
    _row(26, "C", "2020-01-01", A, 20, 0),
    _row(27, "C", "2020-01-02", P, 30, 0),
    _row(28, "C", "2020-01-02", P, 40, 0),
    _row(29, "C", "2020-01-02", R, -5, 0),
    _row(30, "C", "2020-01-02", R, -7, 0),
    _row(31, "C", "2020-01-03", P, 30, 0),
    _row(32, "D", "2020-01-01", A, 5, 0),
    _row(33, "D", "2020-01-04", A, 5, 0),
    _row(34, "D", "2020-01-11", P, 30, 0),
    _row(35, "D", "2020-01-20", A, 5, 0),
    _row(36, "E", "2020-01-01", P, 0, 0),
    _row(37, "E", "2020-01-02", P, -5, 5),
    _row(38, "E", "2020-01-03", P, -20, 2),
    _row(39, "E", "2020-01-04", P, -18, -2),
    _row(40, "E", "2020-01-05", P, 20.70, 2.30),
    _row(41, "E", "2020-01-06", A, 10, 5),
    _row(42, "F", "2020-01-01", R, -5, 0),
    _row(43, "F", "2020-01-01", R, -5, 0),
    _row(44, "G", "2020-01-01", P, 30, 0),
    _row(45, "G", "2020-01-01", P, 30, 0),
    _row(46, "H", "2020-01-01", A, 0.10, 0),
    _row(47, "H", "2020-01-02", A, 0.20, 0),
    _row(48, "H", "2020-01-03", P, 30, 0),
    _row(49, "H", "2020-01-03", R, -0.30, 0),
    _row(50, "H", "2020-01-04", P, 30, 0),
    _row(51, "I", "2020-01-01", P, 30, 0),
    _row(52, "I", "2020-01-05", A, -5, 0),
]

# seq: voucher_red, cumsum, delta_a, delta_p, flags under running_min; then
# cumsum and voucher flags under min_amount where they differ.
EDGES_EXPECTED = {
    17: (-10, 20, None, 1, {"p_v_red"}, (10, {"p_v_red"})),
    19: (-10, 10, None, 1, {"p_v_red"}, (0, {"p_v_red", "p_v_empty"})),
    21: (0, 0, None, None, {"p_v_empty"}, (-10, set())),
    22: (0, 10, 1, None, set(), (20, set())),
    23: (-10, 10, None, 1, {"p_v_red"}, (20, {"p_v_red"})),
    25: (0, 0, None, None, {"p_v_empty"}, (10, {"p_v_miss"})),
    26: (0, 20, 1, None, set(), (27, set())),
    27: (0, 20, None, 0, {"p_v_miss"}, (27, {"p_v_miss"})),
    28: (-5, 20, None, 1, {"p_v_red"}, (27, {"p_v_red"})),
    31: (0, 8, None, None, {"p_v_miss"}, (15, {"p_v_miss"})),
    32: (0, 5, 3, None, set(), None),
    33: (0, 10, 7, None, set(), None),
    34: (0, 10, None, None, {"p_v_miss"}, None),
    35: (0, 15, None, None, set(), None),
    36: (0, 0, None, 1, {"p_v_empty"}, None),
    37: (0, 0, None, 1, {"p_v_empty", "p_discount"}, None),
    38: (0, 0, None, 1, {"p_v_empty"}, None),
    39: (0, 0, None, 1, {"p_v_empty", "p_discount"}, None),
    40: (0, 0, None, None, {"p_v_empty", "p_discount"}, None),
    41: (0, 10, None, None, {"p_discount"}, None),
    44: (0, 0, None, 0, {"p_v_empty"}, None),
    45: (0, 0, None, None, {"p_v_empty"}, None),
    46: (0, 0.10, 1, None, set(), (0.40, set())),
    47: (0, 0.30, 1, None, set(), (0.60, set())),
    48: (-0.30, 0.30, None, 1, {"p_v_red"}, (0.60, {"p_v_red"})),
    50: (0, 0, None, None, {"p_v_empty"}, (0.30, {"p_v_miss"})),
    51: (-5, 5, None, None, {"p_v_red"}, None),
    52: (0, 0, None, None, set(), None),
}

# Raw export rows for the cleaning walk-through.
RAW_CLEANING = [
    (1, 900, dt.date(2020, 1, 1), "Return", "Payment", Decimal("-20.00"), Decimal("0.00"), dt.datetime(2020, 1, 2)),
    (2, 700, dt.date(2020, 1, 1), "Purchase", "Loyalty", Decimal("30.00"), Decimal("0.00"), dt.datetime(2020, 1, 2)),
    (3, 500, dt.date(2020, 1, 2), "Activation", "Financial Voucher", Decimal("5.00"), Decimal("0.00"), dt.datetime(2020, 1, 3)),
    (4, 700, dt.date(2020, 1, 3), "Redemption", "Financial Voucher", Decimal("-5.00"), Decimal("0.00"), dt.datetime(2020, 1, 4)),
    (5, 900, dt.date(2020, 1, 4), "Purchase", "Payment", Decimal("10.00"), Decimal("1.00"), dt.datetime(2020, 1, 5)),
    (6, 300, dt.date(2020, 1, 5), "Return", "Loyalty", Decimal("-8.00"), Decimal("0.00"), dt.datetime(2020, 1, 6)),
]


def clean_frame(spark, rows):
    return spark.createDataFrame(rows, S.CLEAN_SCHEMA)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, S.RAW_SCHEMA)
