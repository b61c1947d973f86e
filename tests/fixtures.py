"""Small hand-made receipts and lines with known report answers.

All rows are invented for the tests. Purchase texts include one that is not a
date; store fields mix address-only, number-only, phone-only and no identifier.
"""

import datetime
from decimal import Decimal

from tillroll.sources import ITEMS_SCHEMA, RECEIPTS_SCHEMA

AS_OF = "2021-08-01 00:00:00"
SCANNED = datetime.datetime(2021, 8, 1)

# receipt_id, store_name, address, number, phone, total, purchase text, agent
EDGE_RECEIPTS = [
    ("r01", "Acme", "1 Oak St", "11", "555-0101", "10.00", "2021-03-01 09:00:00.000", "Fetch/2.1 (iPhone; iOS 14.4)"),
    ("r02", "Acme", "1 Oak St", None, None, "5.50", "2021-03-01 09:00:00.000", "Fetch/2.1 (iPhone; iOS 14.4)"),
    ("r03", "ACME Inc", "1 Oak St", None, None, "4.00", "2021-03-02 12:00:00.000", "Fetch/2.2 (iPhone; iOS 14.5)"),
    ("r04", "Bolt", None, "22", None, "7.00", "2021-03-01 10:00:00.000", "Fetch/2.1 (Pixel 4; Android 11)"),
    ("r05", "Cove", None, None, "555-0103", "3.00", "2020-08-01 00:00:00.000", "Fetch/1.9 (iPad; iOS 13)"),
    ("r06", "Cove", None, None, "555-0103", "99.00", "2020-07-31 23:59:59.999", "Fetch/1.9 (iPad; iOS 13)"),
    ("r07", "Dune", None, None, None, "50.00", "2020-12-31 23:59:59.999", "Mozilla/5.0 (Linux; Android 10)"),
    ("r08", "Echo", None, "44", "555-0104", None, "2021-01-01 00:00:00.000", None),
    ("r09", "Acme", "1 Oak St", None, None, "8.00", "not a date", "Fetch/2.1 (iPhone; iOS 14.4)"),
    ("r10", None, "2 Elm St", None, None, "-2.00", "2021-03-03 08:00:00.000",
     "Fetch/2.1 (moto g(7) power; Android 10)"),
]

EDGE_ITEMS = [
    ("r01", "Food|Snacks|Chips"), ("r01", "Food|Snacks|Chips"), ("r01", "Food|Dairy|Milk"),
    ("r02", "Drinks|Milk"), ("r02", "Soap"), ("r02", None), ("r03", "Food|"),
    ("r04", "Food|Snacks|Chips"), ("r05", "Food|Dairy|Milk"), ("r06", "Soap"), ("r07", "Soap"),
    ("r08", "Soap"), ("r09", "Soap"), ("r99", "Soap"), (None, "Soap"),
]


def receipts_df(spark, rows):
    """Receipts in the raw table layout from (id, name, address, number, phone, total, text, agent)."""
    full = [(rid, "u1", name, addr, None, None, num, phone,
             Decimal(total) if total is not None else None, text, SCANNED, agent)
            for rid, name, addr, num, phone, total, text, agent in rows]
    return spark.createDataFrame(full, RECEIPTS_SCHEMA)


def items_df(spark, rows):
    """Receipt lines in the raw table layout from (receipt id, category)."""
    full = [(rid, i + 1, None, None, cat, 1.0, Decimal("1.00")) for i, (rid, cat) in enumerate(rows)]
    return spark.createDataFrame(full, ITEMS_SCHEMA)
