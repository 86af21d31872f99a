"""The twelve documented example transactions and helpers to build small tables."""

from datetime import datetime

from featurewright.schemas import RAW_TRANSACTIONS

# Example transactions: id, customer, time, amount, channel, promo (None = JSON null), items.
SEED = [
    ("tx0001", "cust01", "2025-10-10 09:00:00", 120.50, "web", "X", [("A", 1)]),
    ("tx0002", "cust01", "2025-10-12 11:30:00", 40.00, "app", None, [("B", 2)]),
    ("tx0003", "cust02", "2025-10-01 10:00:00", 300.00, "pos", "Y", [("C", 1), ("D", 2)]),
    ("tx0004", "cust01", "2025-09-11 10:00:00", 75.00, "web", "X", [("A", 3)]),
    ("tx0005", "cust03", "2025-09-30 08:00:00", 15.00, "app", None, [("E", 1)]),
    ("tx0006", "cust02", "2025-10-09 14:00:00", 25.00, "web", "Z", [("C", 1)]),
    ("tx0007", "cust02", "2025-10-15 16:00:00", 150.00, "web", "Y", [("F", 2)]),
    ("tx0008", "cust03", "2025-10-08 12:00:00", 85.00, "app", "X", [("G", 1)]),
    ("tx0009", "cust04", "2025-10-05 14:30:00", 200.00, "pos", "Z", [("H", 3)]),
    ("tx0010", "cust04", "2025-10-18 10:15:00", 95.00, "web", None, [("I", 2)]),
    ("tx0011", "cust05", "2025-10-03 09:45:00", 180.00, "app", "Y", [("J", 1)]),
    ("tx0012", "cust05", "2025-10-20 15:20:00", 60.00, "web", "X", [("K", 4)]),
]


def _payload(promo, items):
    import json
    return json.dumps({"promo": promo, "items": [{"sku": s, "qty": q} for s, q in items]})


def seed_rows(loaded_at="2025-10-21 00:00:00"):
    return [(t, c, datetime.fromisoformat(ts), a, ch, _payload(p, it), datetime.fromisoformat(loaded_at))
            for t, c, ts, a, ch, p, it in SEED]


def seed_frame(spark, extra=()):
    return spark.createDataFrame(seed_rows() + list(extra), RAW_TRANSACTIONS)
