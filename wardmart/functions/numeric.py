"""Numeric expressions: cent rounding, exact percentages and shortest decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents_half_even(c: Column) -> Column:
    """Round a double to cents the way NumPy does: ``rint(x * 100) / 100`` in double precision.

    ``rint`` rounds exact halves to the even integer, so 0.125 gives 0.12 and 2.675 gives 2.68
    (2.675 * 100 is exactly 267.5 in double precision). Null stays null.
    """
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def round_half_even_double(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` places as ``rint(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct_half_even(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded to ``digits`` places, exact ties to the even digit.

    Computed with integer arithmetic on the counts, so the result is the correctly rounded value of
    the exact ratio; null when ``whole`` is 0 or null.
    """
    scale = 100 * 10**digits
    num = part.cast("long") * F.lit(scale)
    den = whole.cast("long")
    rem = F.pmod(num, den)
    quot = ((num - rem) / den).cast("long")
    twice = rem * 2
    rounded = (
        F.when(twice > den, quot + 1)
        .when((twice == den) & (F.pmod(quot, F.lit(2)) == 1), quot + 1)
        .otherwise(quot)
    )
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        rounded.cast("double") / F.lit(float(10**digits))
    )


def _tiny_digits(c: Column) -> Column:
    """The digits of a number that is written with a negative exponent, as 12 for 1.2E-21."""
    mantissa = F.substring_index(F.abs(c).cast("string"), "E", 1)
    return F.rtrim(F.replace(mantissa, F.lit("."), F.lit("")), F.lit("0"))


def _tiny_exponent(c: Column) -> Column:
    """The size of that exponent, as 21 for 1.2E-21."""
    return F.coalesce(F.substring_index(F.abs(c).cast("string"), "E-", -1).try_cast("int"), F.lit(1))


# Below this, a double times a power of ten is off by less than a quarter, so rounding it finds the right integer.
_EXACT_BELOW = 2.0**49


def has_decimals_at_most(c: Column, digits: int) -> Column:
    """Whether some decimal text with ``digits`` (20 at most) places after the point reads back to the same double.

    Decimal arithmetic, which ``round`` uses, is only needed for numbers with very many digits.
    """
    scale = F.lit(float(10**digits))
    near = F.abs(c) < F.lit(_EXACT_BELOW / 10**digits)
    return F.when(near, F.rint(c * scale) / scale == c).otherwise(F.round(c, digits) == c)


def decimals_in_shortest_form(c: Column, max_digits: int = 20) -> Column:
    """Digits after the point in the shortest decimal text that reads back to the same double.

    The smallest ``d`` with ``round(x, d) == x``; null for null. Up to ``max_digits`` it is computed
    without the JVM's ``Double.toString``, which is not always the shortest form on Java 17. Only numbers
    below 0.001 can need more digits; they are taken from that text, which always reads back.
    """
    expr = F.length(_tiny_digits(c)) + _tiny_exponent(c) - 1
    for d in range(max_digits, -1, -1):
        expr = F.when(has_decimals_at_most(c, d), F.lit(d)).otherwise(expr)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(expr)


def shortest_decimal_text(c: Column, max_digits: int = 20, digits: Column | None = None) -> Column:
    """Shortest decimal text of a double that reads back to it, without exponent, one decimal at least.

    ``1.0E7`` gives ``10000000.0``, ``5056.036042`` gives ``5056.036042``; null stays null.
    ``digits`` is :func:`decimals_in_shortest_form` of ``c``, where a column has it already.
    """
    d = decimals_in_shortest_form(c, max_digits) if digits is None else digits
    tiny = F.concat(F.when(c < 0, "-").otherwise(""), F.lit("0."), F.repeat(F.lit("0"), _tiny_exponent(c) - 1), _tiny_digits(c))
    expr = F.when(d > max_digits, tiny).otherwise(F.format_string("%.1f", c))
    for k in range(2, max_digits + 1):
        expr = F.when(d == k, F.format_string(f"%.{k}f", c)).otherwise(expr)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr)
