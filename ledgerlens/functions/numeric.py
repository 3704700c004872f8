"""Exact money arithmetic and the two rounding conventions.

Reports round "half away from zero from the exact decimal value".  Summing
doubles is order dependent, so money is summed as DECIMAL(38, 10); a
rounded average or percentage is then computed with integer arithmetic on
the scaled sums, which is exact and independent of partitioning.

Features and prices follow binary rounding instead: scale by 10^p, round
half to even, divide again (``rint``), the way array libraries round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,10)"
_UNITS = 10 ** 10  # one unit of the last MONEY digit, as an integer scale


def exact(col: Column | str) -> Column:
    """The value as an exact decimal with ten fractional digits."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def exact_sum(col: Column | str) -> Column:
    """Order-independent sum of a double column, as DECIMAL(38, 10)."""
    return F.sum(exact(col))


def round_money(value: Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero, returned as a double."""
    return F.round(value.cast(MONEY), places).cast("double")


def _scaled_integer(value: Column) -> Column:
    return (F.abs(value.cast(MONEY)) * F.lit(_UNITS)).cast("decimal(38,0)")


def rounded_quotient(numerator: Column, denominator: Column, places: int = 2, times: int = 1) -> Column:
    """``round(times * numerator / denominator, places)`` half away from zero, exactly.

    Both inputs are exact decimals or integers.  The quotient is formed as an
    integer division of the scaled values, so no intermediate rounding can
    move a value across a rounding boundary (``times`` = 100 gives a
    percentage).  Null when either input is null or the denominator is zero.
    """
    num = _scaled_integer(numerator)
    den = _scaled_integer(denominator)
    factor = 10 ** places
    steps = F.call_function("div", num * F.lit(2 * factor * times) + den, den * F.lit(2))
    sign = F.signum(numerator.cast(MONEY)) * F.signum(denominator.cast(MONEY))
    return (F.when(den == 0, F.lit(None))
            .otherwise(sign * steps.cast("double") / F.lit(float(factor))))


def round_half_even_binary(col: Column, places: int = 2) -> Column:
    """Round a double to ``places`` the way binary array libraries do."""
    factor = float(10 ** places)
    return F.rint(col * F.lit(factor)) / F.lit(factor)


def seeded_bits(seed: int, salt: str, key: Column) -> Column:
    """A 52-bit non-negative integer drawn from ``seed``, ``salt`` and ``key``.

    It is the first 13 hex digits of md5("<seed>:<salt>:<key>"), so it does
    not depend on partitioning or row order and fits a double exactly.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def seeded_unit(seed: int, salt: str, key: Column) -> Column:
    """A uniform draw in [0, 1) from ``seed``, ``salt`` and ``key``."""
    return seeded_bits(seed, salt, key).cast("double") / F.lit(float(2 ** 52))
