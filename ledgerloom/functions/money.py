"""Money arithmetic as Spark Columns.

Amounts stay exact decimals until the final projection, and every rounding
is half-up (away from zero for negatives), which is how Spark rounds
decimals.  Sums over many rows are taken in integer cents, which keeps the
aggregation buffer a plain ``long``; ratios are then computed from cents as
decimals narrow enough to keep 18 fractional digits before the last rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.schemas import MONEY, RATE

WIDE = T.DecimalType(30, 2)
CENTS = T.DecimalType(18, 0)
COUNT = T.DecimalType(28, 0)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fx_rate(currency: Column | str, rate: Column | str, base: str = "USD") -> Column:
    """The rate to divide by: 1 for the base currency or a missing rate."""
    return (F.when((_c(currency) == F.lit(base)) | _c(rate).isNull(), F.lit(1).cast(RATE))
            .otherwise(_c(rate).cast(RATE)))


def to_base_currency(amount: Column | str, rate: Column | str) -> Column:
    """Local amount divided by the local-per-USD rate, rounded to the cent."""
    return F.round(_c(amount).cast(MONEY) / _c(rate).cast(RATE), 2).cast(MONEY)


def localize_price(price_usd: Column | str, rate: Column | str) -> Column:
    """USD price times the local-per-USD rate, rounded to the cent."""
    return F.round(_c(price_usd).cast(MONEY) * _c(rate).cast(RATE), 2).cast(MONEY)


def net_line_amount(qty: Column | str, price: Column | str, discount: Column | str) -> Column:
    """``round(qty * price * (1 - discount), 2)``; null when any input is null."""
    gross = _c(qty).cast(T.DecimalType(10, 0)) * _c(price).cast(MONEY)
    return F.round(gross * (F.lit(1).cast(T.DecimalType(1, 0)) - _c(discount)), 2).cast(MONEY)


def line_cost(unit_cost: Column | str, qty: Column | str) -> Column:
    """Line cost: unit cost times quantity, to the cent."""
    return F.round(_c(unit_cost).cast(MONEY) * _c(qty).cast(T.DecimalType(10, 0)), 2).cast(MONEY)


def line_profit(revenue: Column | str, cost: Column | str) -> Column:
    """Revenue less cost, to the cent."""
    return F.round(_c(revenue).cast(MONEY) - _c(cost).cast(MONEY), 2).cast(MONEY)


def ratio_or_zero(num: Column | str, den: Column | str, dp: int) -> Column:
    """``round(num / den, dp)``; 0 when the divisor is zero or null."""
    d = _c(den)
    return (F.when(d.isNull() | (d == 0), F.lit(0).cast(T.DecimalType(38, dp)))
            .otherwise(F.round(F.try_divide(_c(num), d), dp)))


def ratio_or_null(num: Column | str, den: Column | str, dp: int) -> Column:
    """``round(num / den, dp)``; null when the divisor is zero or null."""
    return F.round(F.try_divide(_c(num), _c(den)), dp)


def growth_rate(current: Column | str, prior: Column | str, dp: int = 4) -> Column:
    """``(current - prior) / prior``; null if either is null or prior is zero."""
    return F.round(F.try_divide(_c(current) - _c(prior), _c(prior)), dp)


def cents(amount: Column | str) -> Column:
    """A two-decimal amount (decimal or double) as an integer number of cents.

    ``amount * 100`` lies within a rounding error of an integer, so ``rint``
    (a plain double operation, unlike ``round``) finds it exactly.
    """
    return F.rint(_c(amount).cast(T.DoubleType()) * 100).cast(T.LongType())


def sum_cents(amount: Column | str) -> Column:
    """Aggregate: exact sum of two-decimal amounts, in cents; a decimal, so no total overflows."""
    return F.sum(cents(amount).cast(CENTS))


def cents_to_money(c: Column | str) -> Column:
    """Cents back to an exact two-decimal amount."""
    return (_c(c).cast(COUNT) / F.lit(100)).cast(WIDE)


def cents_to_double(c: Column | str) -> Column:
    """Cents as a double amount (the nearest double to the exact value)."""
    return (_c(c).cast(COUNT) / F.lit(100)).cast(WIDE).cast(T.DoubleType())


def as_count(c: Column | str) -> Column:
    """A count as a decimal divisor."""
    return _c(c).cast(COUNT)
