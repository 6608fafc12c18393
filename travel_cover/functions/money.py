"""Exact decimal arithmetic and money text.

Ratios are rounded half up exactly once from the exact fraction, using integer
arithmetic on decimal(38,0): half-up of a/n to k places is
floor((2*a*10^k + n) / (2*n)) / 10^k. Spark's own decimal division rounds at
scale 6 first, and that double rounding can move a result by one unit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"


def cents(amount: Column) -> Column:
    """A decimal(.,2) money amount as an exact whole number of hundredths."""
    return (amount * F.lit(100)).cast(_BIG)


def half_up_ratio(numer: Column, denom: Column, places: int, precision: int) -> Column:
    """numer / denom rounded half up once to `places` decimals.

    Both arguments are non-negative whole numbers; the result is
    decimal(precision, places), and null when denom is 0 or null.
    """
    n = numer.cast(_BIG)
    d = denom.cast(_BIG)
    top = n * F.lit(2 * 10**places).cast(_BIG) + d
    two_d = d * F.lit(2).cast(_BIG)
    whole = ((top - F.pmod(top, two_d)) / two_d).cast(_BIG)
    scaled = whole if places == 0 else whole / F.lit(10**places).cast(_BIG)
    return F.when(d > 0, scaled.cast(f"decimal({precision},{places})"))


def whole_vnd_text(amount: Column) -> Column:
    """Whole VND display text: truncate toward zero, group thousands with
    commas, and append ' ₫'; an em dash for a missing amount."""
    truncated = F.when(amount >= 0, F.floor(amount)).otherwise(F.ceil(amount)).cast("decimal(38,0)")
    return F.when(amount.isNull(), F.lit("—")).otherwise(
        F.concat(F.format_number(truncated, 0), F.lit(" ₫"))
    )


def rounded_price_text(amount: Column) -> Column:
    """A rate rounded half up to whole VND with comma-grouped thousands."""
    return F.format_number(F.round(amount, 0), 0)
