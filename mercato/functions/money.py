"""Column functions for shop money: discounted line amounts and price tiers.

Money stays decimal end to end so sums are exact and rounding is half up.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

BUDGET = "Budget"
MID_RANGE = "Mid-Range"
PREMIUM = "Premium"


def line_net_hundredths(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """quantity * unit_price * (100 - discount), i.e. 100 times the discounted amount.

    Kept scaled by 100 so that summing stays in exact decimals; a NULL discount
    counts as 0. Divide a sum of these with ``hundredths_to_money``.
    """
    return quantity.cast("decimal(10,0)") * unit_price * (F.lit(100) - F.coalesce(discount_pct, F.lit(0)))


def hundredths_to_money(total: Column, precision: int = 22) -> Column:
    """A sum of ``line_net_hundredths`` as money, rounded half up to cents."""
    return F.round(total * F.lit(Decimal("0.01")), 2).cast(f"decimal({precision},2)")


def line_net(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """The discounted amount of one order line, exact (not rounded)."""
    return line_net_hundredths(quantity, unit_price, discount_pct) * F.lit(Decimal("0.01"))


def price_tier(price: Column, low: float | Decimal = Decimal("1000.00"), high: float | Decimal = Decimal("3000.00")) -> Column:
    """Budget below ``low``, Mid-Range from ``low`` to ``high`` inclusive, else Premium.

    A NULL price fails both tests and so is Premium, as a SQL CASE would have it.
    """
    return (
        F.when(price < F.lit(low), BUDGET)
        .when(price <= F.lit(high), MID_RANGE)
        .otherwise(PREMIUM)
    )
