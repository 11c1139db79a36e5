"""Small hand-built inputs for unit tests. All names, ids and amounts are
made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

LANDED_SCHEMA = (
    "transaction_id string, customer_id string, transaction_date string, amount string, "
    "transaction_time string, transaction_type string, merchant string, reference string, "
    "channel string, currency string, source_file string, landed_at timestamp_ntz"
)
CUSTOMER_SCHEMA = "id bigint, customer_id bigint, name string, status string, created_date date, updated_at timestamp_ntz"
ORDER_SCHEMA = "order_id bigint, customer_id bigint, order_date date, total_amount decimal(18,2)"

T0 = dt.datetime(2025, 3, 2, 2, 0, 0)


def landed(tid, cid, date="2025-03-01", amount="10.00", type_="purchase", landed_at=T0, **extra):
    """One landed transaction row (every field text, as landed)."""
    return (
        tid,
        cid,
        date,
        amount,
        extra.get("time", "12:00:00"),
        type_,
        extra.get("merchant", "Test Shop"),
        extra.get("reference", "TRXTEST000001"),
        extra.get("channel", "online"),
        extra.get("currency", "GBP"),
        extra.get("source_file", "transactions_20250302.csv"),
        landed_at,
    )


def customer(id_, name="Test Person", status="active", created=dt.date(2020, 1, 1), updated=T0):
    return (id_, id_, name, status, created, updated)


def order(order_id, cid, amount, date=dt.date(2025, 5, 1)):
    return (order_id, cid, date, None if amount is None else Decimal(amount))
