"""Text normalisation as Spark column expressions.

All functions take and return ``Column`` objects and compile to built-in
expressions, so they stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as missing, besides null and the empty string.  These are
# the tokens a pandas CSV reader turns into NaN by default.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The white space Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\u0085  "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# The same white space as a regular-expression character class.
WHITESPACE_CLASS = "[" + "".join(f"\\u{ord(ch):04X}" for ch in WHITESPACE) + "]"

# A maximal run of cased letters (Unicode Lu, Ll, Lt), or a run of anything else.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_RUNS = rf"[{_CASED}]+|[^{_CASED}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a text value is null, empty or one of the missing tokens."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The value itself, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def strip_text(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (plain ``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def title_text(c: Column | str) -> Column:
    """Title case: the first letter of each run of cased letters in title form,
    the rest lower case.  Digits, apostrophes and other characters are kept and
    start a new run, so ``girl's 3i`` becomes ``Girl'S 3I``.

    ``initcap`` alone only splits on spaces, so the text is cut into runs first.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 0)
    cased = F.transform(
        runs, lambda r: F.when(r.rlike(rf"^[{_CASED}]"), F.initcap(r)).otherwise(r)
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def lower_text(c: Column | str) -> Column:
    return F.lower(_col(c))


def upper_text(c: Column | str) -> Column:
    return F.upper(_col(c))
