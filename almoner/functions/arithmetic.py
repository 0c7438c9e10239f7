"""Monetary sums and means. Decimal arithmetic keeps results independent of partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def sum_or_zero(values: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def money_sum(amounts: Column | str) -> Column:
    """Sum monetary amounts, returning 0 for empty or all-null input."""
    return sum_or_zero(amounts).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator.cast("double"), denominator)


def rounded_mean(total: Column, count: Column, decimals: int = 0) -> Column:
    """Return ``total / count`` rounded half to even, or null if ``count`` is 0.

    ``total`` must have at most two decimal places. Rounding uses the remainder to avoid double rounding: a quotient
    is already rounded once, which over billions of rows turns near-ties into exact ties.
    """
    scaled = (total.cast("decimal(36,2)") * 10**decimals).cast("decimal(36,2)")
    divisor = F.when(count != 0, count)
    remainder = F.pmod(scaled, divisor)
    floor = ((scaled - remainder) / divisor).cast("decimal(34,0)")
    rounds_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & (floor % 2 != 0)
    )
    return (floor + rounds_up.cast("int")) * F.lit(Decimal(1).scaleb(-decimals))
