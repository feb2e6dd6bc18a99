"""Exact money and ratio expressions.

Money stays in decimal from the source columns to the report. Rounding is
half away from zero, which is what Spark's ``round`` does on decimals.
Ratios are rounded with integer arithmetic so no intermediate rounding of
a decimal division can move a result across a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)
PRICE_SUM = DecimalType(38, 4)
WHOLE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(price: Column | str, discount: Column | str, qty: Column | str,
                 rate: Column | str) -> Column:
    """price x (1 - discount) x qty x rate, exact, as decimal(36,12).

    A null discount counts as 0 and a missing rate as 1; both fallbacks are
    typed like their columns so the product keeps every digit.
    """
    one = F.lit(1).cast(DecimalType(1, 0))
    disc = F.coalesce(_col(discount), F.lit(0).cast(DecimalType(5, 4)))
    rt = F.coalesce(_col(rate), F.lit(1).cast(DecimalType(10, 4)))
    return _col(price) * (one - disc) * _col(qty) * rt


def round_money(x: Column | str) -> Column:
    """Round half away from zero to cents, typed decimal(38,2)."""
    return F.round(_col(x), 2).cast(MONEY)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for whole decimals with b > 0, exact."""
    return ((a - F.pmod(a, b)) / b).cast(WHOLE)


def round_ratio(num: Column, den: Column, scale: int = 2, factor: int = 1,
                precision: int = 38) -> Column:
    """factor x num / den rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` must be whole numbers (cast to decimal(38,0) here);
    scale them to integers first, for example cents. Null when ``den`` is 0
    or null.
    """
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    q = n * F.lit(factor * 10 ** scale).cast(WHOLE)
    aq = F.abs(q)
    ad = F.abs(d)
    mag = _floor_div(aq * 2 + ad, ad * 2)
    sign = F.when((q < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1)).cast(WHOLE)
    unscaled = (mag * sign).cast(WHOLE)
    out = (unscaled / F.lit(10 ** scale).cast(WHOLE)).cast(DecimalType(precision, scale))
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(DecimalType(precision, scale))).otherwise(out)


def cents(x: Column | str) -> Column:
    """A decimal amount with two places as a whole number of cents."""
    return (_col(x) * F.lit(100)).cast(WHOLE)
