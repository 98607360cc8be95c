"""DuckDB fragments for writing reference SQL of the jobs.

The reference SQL states, independently of the Spark code, what a job
returns; the tests run it on DuckDB over the same tables and compare.  These
helpers spell the shared rules (missing tokens, white space, number and date
parsing, exact half-to-even rounding) once, as DuckDB expressions.
"""

from __future__ import annotations

from spokeline.functions.text import MISSING_TOKENS, WHITESPACE
from spokeline.functions.numbers import NUMBER_PATTERN

WS = "||".join(f"chr({ord(ch)})" for ch in WHITESPACE)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} = '' OR {x} IN ({_TOKENS}))"


def present(x: str) -> str:
    """The text, or NULL when missing."""
    return f"(CASE WHEN NOT {missing(x)} THEN {x} END)"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def num(x: str, typ: str = "DECIMAL(18,6)") -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER_PATTERN}') THEN TRY_CAST({s} AS {typ}) END)"


def dbl(x: str) -> str:
    return num(x, "DOUBLE")


def date(x: str) -> str:
    s = strip(present(x))
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)"
    )


def round2(x: str, places: int = 2) -> str:
    """Exact decimal rounded half to even, as DOUBLE."""
    return f"CAST(round_even({x}, {places}) AS DOUBLE)"


def _unscaled(x: str) -> str:
    return f"CAST(replace(CAST(CAST(abs({x}) AS DECIMAL(38,8)) AS VARCHAR), '.', '') AS HUGEINT)"


def ratio(n: str, d: str, places: int = 2) -> str:
    """n / d rounded half to even to ``places`` decimals from the exact value, as DOUBLE."""
    x = f"({_unscaled(n)} * {10 ** places})"
    m = _unscaled(d)
    q = f"({x} // {m})"
    r = f"({x} % {m})"
    rounded = f"({q} + CASE WHEN 2 * {r} > {m} OR (2 * {r} = {m} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    return (
        f"(CASE WHEN {n} IS NULL OR {d} IS NULL OR {d} = 0 THEN NULL "
        f"ELSE CAST({sign} * {rounded} AS DOUBLE) / {10.0 ** places} END)"
    )


def lines_cte(table: str = "order_items") -> str:
    """Order lines with parsed qty, price, disc and amount."""
    q, p, d = num("quantity"), num("list_price"), num("discount")
    return (
        f"SELECT order_id, item_id, product_id, {q} AS qty, {p} AS price, {d} AS disc, "
        f"{q} * {p} * (1 - {d}) AS amount FROM {table}"
    )


def sales_select() -> str:
    """total_quantity, total_sales, avg_discount over a group of lines named l."""
    return (
        "CAST(trunc(coalesce(sum(l.qty), 0)) AS BIGINT) AS total_quantity, "
        f"{round2('coalesce(sum(l.amount), 0)')} AS total_sales, "
        f"{ratio('sum(l.disc)', 'count(l.disc)')} AS avg_discount"
    )
