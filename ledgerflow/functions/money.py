"""Money arithmetic in exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# UK standard VAT rate, applied as an exact decimal so decimal(18,2) amounts
# give decimal(21,3) VAT-inclusive amounts with no floating-point error.
VAT_RATE = Decimal("1.2")

# Spend tiers: lower bound of each tier, first match wins; below all is 'low'.
SPEND_TIERS = [("high", Decimal("1000")), ("medium", Decimal("100"))]
LOWEST_TIER = "low"


def with_vat(amount: Column | str, rate: Decimal = VAT_RATE) -> Column:
    """``amount * rate`` in decimals, unrounded; null stays null."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return a * F.lit(rate)


def spend_tier(amount: Column | str) -> Column:
    """'high' from 1000, 'medium' from 100, else 'low' (null and negatives too)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    out = None
    for label, bound in SPEND_TIERS:
        cond = a >= F.lit(bound)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(LOWEST_TIER)


def half_up_mean(total: Column, n: Column, scale: int = 2) -> Column:
    """``total / n`` rounded half-up (away from zero) to ``scale`` places.

    ``total`` is a decimal of at most ``scale`` places. The mean is worked out
    in whole units of the last place, so it is rounded only once. Null when
    ``n`` is 0 or either side is null.
    """
    units = (total * 10**scale).cast("decimal(38,0)")
    double = F.nullif(n, F.lit(0)).cast("decimal(20,0)") * 2
    raised = F.abs(units) * 2 + n
    whole = ((raised - raised % double) / double).cast("decimal(38,0)")
    return (F.when(units < 0, -whole).otherwise(whole) / 10**scale).cast(f"decimal(38,{scale})")
