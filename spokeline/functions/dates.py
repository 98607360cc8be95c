"""Strict date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.functions.text import WHITESPACE_CLASS

# Dates are accepted only as yyyy-MM-dd; other layouts and impossible days
# (2017-02-31) are null rather than guessed.
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_IN_WHITESPACE = rf"^{WHITESPACE_CLASS}*({DATE_PATTERN}){WHITESPACE_CLASS}*$"


def parse_date(c: Column | str) -> Column:
    """Parse text to a date when, stripped, it is exactly yyyy-MM-dd and a real day."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.regexp_extract(c, _DATE_IN_WHITESPACE, 1)
    return F.try_to_date(F.when(s != "", s), "yyyy-MM-dd")
