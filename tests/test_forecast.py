"""Failure forecasts beat the overall share on later payments, and use only what had landed."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerflow.operators.forecast import STRENGTHS, failure_forecast, learn_strength
from tests.rows import LANDED_SCHEMA, landed

CUTOFF = dt.datetime(2025, 7, 1)


def _history(seed: int = 1) -> list[tuple]:
    """Made-up payments of 60 customers, a third of whom fail often."""
    rng, rows = random.Random(seed), []
    for i in range(6000):
        customer, day = rng.randrange(60), dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(240))
        kind = "error" if rng.random() < (0.4 if customer % 3 == 0 else 0.03) else "purchase"
        rows.append(landed(str(i), str(customer), str(day), type_=kind, landed_at=dt.datetime.combine(day, dt.time(3))))
    return rows


def test_forecast_separates_customers_and_ignores_later_rows(spark):
    rows = spark.createDataFrame(_history(), LANDED_SCHEMA)
    found = {r["customer_id"]: r for r in failure_forecast(rows, CUTOFF).collect()}
    known = failure_forecast(rows.where(F.col("landed_at") < F.lit("2025-07-01").cast("timestamp_ntz")), CUTOFF)
    assert {r["customer_id"]: r for r in known.collect()} == found
    assert len(found) == 60 and all(0 < r["failure_probability"] < 1 for r in found.values())
    often = [r["failure_probability"] for c, r in found.items() if c % 3 == 0]
    seldom = [r["failure_probability"] for c, r in found.items() if c % 3]
    assert min(often) > 0.2 > 0.15 > max(seldom)


def test_short_and_empty_histories(spark):
    one = spark.createDataFrame([landed("1", "5", type_="error"), landed("2", "6", None)], LANDED_SCHEMA)
    assert {r["customer_id"]: r["history_count"] for r in failure_forecast(one, CUTOFF).collect()} == {5: 1, 6: 1}
    assert all(0 < r["failure_probability"] < 1 for r in failure_forecast(one, CUTOFF).collect())
    assert failure_forecast(one.limit(0), CUTOFF).count() == 0


def test_strength_follows_how_much_customers_differ(spark):
    schema = "early_failed long, early_count long, late_failed long, late_count long"
    apart = spark.createDataFrame([(0, 50, 0, 50), (25, 50, 25, 50)] * 5, schema)
    alike = spark.createDataFrame([(2, 50, 8, 50), (8, 50, 2, 50)] * 5, schema)
    assert learn_strength(apart) < 8
    assert learn_strength(alike) == STRENGTHS[-1]
