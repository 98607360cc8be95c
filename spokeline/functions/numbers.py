"""Lenient number parsing and exact rounding.

Text numbers are accepted only when, after stripping white space, they fully
match ``NUMBER_PATTERN``; anything else (``abc``, ``1,000``, ``3d``, ``NaN``)
is null.  Money is summed as decimals so that totals do not depend on the
order of summation, and rounded half to even from the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.functions.text import WHITESPACE_CLASS

# A plain or scientific decimal number, optionally signed.
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Decimal type used for parsed measures.  Eight fractional digits keep every
# price, quantity and discount of the feeds exact; twenty integer digits leave
# room for the largest single value.
MEASURE_DECIMAL = "decimal(28,8)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same rule as one regular expression: white space at either end, the
# number in between.  One pass per value instead of a strip and a match.
_NUMBER_IN_WHITESPACE = rf"^{WHITESPACE_CLASS}*({NUMBER_PATTERN}){WHITESPACE_CLASS}*$"


def numeric_text(c: Column | str) -> Column:
    """The text of a plain number without the white space around it; null for any other text."""
    # Missing tokens and empty text never match the pattern, so they come out null.
    s = F.regexp_extract(_col(c), _NUMBER_IN_WHITESPACE, 1)
    return F.when(s != "", s)


def parse_double(c: Column | str) -> Column:
    """Parse text to double; null when it is not a plain number."""
    return numeric_text(c).try_cast("double")


def parse_decimal(c: Column | str, decimal_type: str = MEASURE_DECIMAL) -> Column:
    """Parse text to an exact decimal; null when it is not a plain number."""
    return numeric_text(c).try_cast(decimal_type)


def clamp(c: Column | str, lo: float, hi: float, type_name: str = "double") -> Column:
    """Clamp to [lo, hi]; null stays null (``least``/``greatest`` would not keep it).

    ``type_name`` is the type of the bounds, e.g. a decimal type to stay exact.
    """
    c = _col(c)
    low, high = F.lit(lo).cast(type_name), F.lit(hi).cast(type_name)
    return F.when(c < low, low).when(c > high, high).otherwise(c)


def round_decimal(c: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half to even and return a double."""
    return F.bround(_col(c), places).cast("double")


def _scaled_integer(c: Column, scale: int) -> Column:
    # c * 10^scale as an integral decimal; exact for values with <= scale digits.
    return (c.cast("decimal(38,%d)" % scale) * F.lit(10**scale)).cast("decimal(38,0)")


def round_ratio(num: Column | str, den: Column | str, places: int = 2, scale: int = 8) -> Column:
    """``num / den`` rounded half to even to ``places`` decimals, computed exactly.

    Decimal division in Spark rounds its quotient half-up to a few digits,
    which can turn a value just below a tie into a tie.  Here the quotient is
    taken in integers: with X = |num| * 10^(places+scale) and M = |den| * 10^scale,
    the remainder r = X mod M is exact, q = (X - r) / M divides exactly, and
    r decides the last digit.  Null when either side is null or den is zero.
    """
    num, den = _col(num), _col(den)
    x = F.abs(_scaled_integer(num, scale)) * F.lit(10**places)
    m = F.abs(_scaled_integer(den, scale))
    safe_m = F.when(m != 0, m)
    r = x % safe_m
    q = ((x - r) / safe_m).cast("decimal(38,0)")
    up = (r * 2 > safe_m) | ((r * 2 == safe_m) & (q % 2 == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -rounded).otherwise(rounded)
    return signed.cast("double") / F.lit(float(10**places))
