"""Exact percentages."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, denominator: Column, zero_when_empty: bool = True) -> Column:
    """100 * numerator / denominator as ``decimal(5,2)``, rounded half up.

    Both operands are taken as whole hundredths and divided once, as integers,
    so money and counts never pass through floating point or a rounded
    quotient. A zero denominator gives 0; a NULL one gives NULL.
    """
    hundredths = lambda c: (F.abs(c.cast("decimal(28,2)")) * 100).cast("decimal(30,0)")
    num, den = hundredths(numerator), hundredths(F.nullif(denominator, F.lit(0)))
    # Adding half the divisor before an integer division rounds half up.
    whole = F.call_function("div", num * 20000 + den, den * 2)
    sign = F.when((numerator < 0) != (denominator < 0), -1).otherwise(1)
    ratio = (whole * sign * F.lit(Decimal("0.01"))).cast("decimal(5,2)")
    zero = F.lit(0).cast("decimal(5,2)") if zero_when_empty else F.lit(None).cast("decimal(5,2)")
    return F.when(denominator.isNull(), F.lit(None).cast("decimal(5,2)")).when(
        denominator == 0, zero
    ).otherwise(ratio)
