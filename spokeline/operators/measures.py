"""Sales and stock measures that roll up exactly.

Order lines and stock rows are parsed once into exact decimals.  Measures
are kept as partial sums (quantity, revenue, discount sum and count) that can
be summed again at any coarser grain without error, so a job aggregates the
fact table by product first, joins the small result to the dimensions, and
only then groups by category, brand or year.  Pre-aggregating before the
join keeps a best-selling product from sending a tenth of all lines through
one join task: partial aggregation collapses it on every executor.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.functions import clamp, parse_decimal, round_decimal, round_ratio
from spokeline.functions.numbers import MEASURE_DECIMAL, numeric_text

SALES_PARTIALS = ("qty_sum", "amount_sum", "far_sum", "disc_sum", "disc_n")

_FACTORS = {"quantity": "qty", "list_price": "price", "discount": "disc"}
#: Lines worth less than this are summed exactly; billions of them fit the sum.
_EXACT_BELOW = 10**12


def line_amount(qty: Column, price: Column, disc: Column) -> Column:
    """Net revenue of a line: quantity x line price x (1 - discount); null if any part is, or if it is not below ``_EXACT_BELOW``.

    The factors of ordinary lines take few enough digits for an exact product.
    Others are multiplied as doubles and count with some 15 digits.
    """
    q, p, d = qty.try_cast("decimal(12,4)"), price.try_cast("decimal(12,4)"), disc.try_cast("decimal(10,8)")
    exact = (q == qty) & (p == price) & (d == disc)
    wide = _product(qty, price, disc)
    return F.when(F.abs(wide) < _EXACT_BELOW, F.when(exact, q * p * (F.lit(1) - d)).otherwise(wide.try_cast("decimal(37,16)")))


def _product(qty: Column, price: Column, disc: Column) -> Column:
    return qty.try_cast("double") * price.try_cast("double") * (F.lit(1.0) - disc.try_cast("double"))


def measure(df: DataFrame, column: str) -> Column:
    """A measure column as an exact decimal: raw text is parsed, typed numbers are cast."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return parse_decimal(column)
    return F.col(column).try_cast(MEASURE_DECIMAL)


def order_lines(
    order_items: DataFrame, keep: tuple[str, ...] = ("order_id", "product_id"), discount: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Order lines with parsed measures: qty, price (the line's own), disc, and what the line is worth.

    ``amount`` is the exact worth of ordinary lines.  That of the others, whose
    numbers are too large for an exact sum, is in the double ``far`` instead.
    ``discount`` may change the parsed discount first.
    """
    text = {c for c in _FACTORS if isinstance(order_items.schema[c].dataType, T.StringType)}
    raw = order_items.select(*keep, *[(numeric_text(c) if c in text else F.col(c)).alias(n) for c, n in _FACTORS.items()])
    # Separate projections, so each text is matched and parsed once even though
    # the later ones read the values several times.
    fits = {n: F.col(n).try_cast(MEASURE_DECIMAL) for n in _FACTORS.values()}
    if discount:
        fits["disc"] = discount(fits["disc"])
    unfit = reduce(or_, [F.col(n).isNotNull() & fit.isNull() for n, fit in fits.items()])
    parsed = raw.select(*keep, *[fit.alias(n) for n, fit in fits.items()], F.when(unfit, _product(*map(F.col, fits))).alias("far"))
    amount = line_amount(F.col("qty"), F.col("price"), F.col("disc"))
    worth = parsed.withColumn("amount", amount)
    return worth.withColumn("far", F.when(F.col("amount").isNull(), F.coalesce("far", _product(*map(F.col, fits)))))


def sales_partials(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Partial sales sums per key; re-summable with :func:`rollup_sales`."""
    return lines.groupBy(*keys).agg(
        F.sum("qty").alias("qty_sum"),
        *amount_sums(),
        F.sum("disc").alias("disc_sum"),
        F.count("disc").alias("disc_n"),
    )


def rollup_sales(partials: DataFrame, keys: list[str]) -> DataFrame:
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SALES_PARTIALS])


def amount_sums(amount: str = "amount", far: str = "far") -> list[Column]:
    """The two sums of revenue that :func:`total_sales` puts together."""
    return [F.sum(amount).alias("amount_sum"), F.sum(far).alias("far_sum")]


def total_quantity(col: str = "qty_sum") -> Column:
    """Sum of quantities as bigint, fraction truncated; 0 when all were null, the nearest bigint when out of range."""
    return F.coalesce(clamp(col, -(2**63), 2**63 - 1, "decimal(38,8)"), F.lit(0)).cast("long").alias("total_quantity")


def total_sales(col: str = "amount_sum", name: str = "total_sales", far: str = "far_sum") -> Column:
    """Revenue rounded to cents, ties to even, from the exact decimal sum; 0 when all were null."""
    return (F.coalesce(round_decimal(col, 2), F.lit(0.0)) + F.coalesce(far, F.lit(0.0))).alias(name)


def avg_discount() -> Column:
    """Unweighted mean of the non-null discounts, rounded half to even; null when none."""
    return round_ratio(F.col("disc_sum"), F.col("disc_n"), 2).alias("avg_discount")


def sales_columns() -> list[Column]:
    return [total_quantity(), total_sales(), avg_discount()]


def stock_rows(stocks: DataFrame) -> DataFrame:
    """Stock rows with the quantity parsed to an exact decimal."""
    return stocks.select("store_id", "product_id", measure(stocks, "quantity").alias("qty"))


def stock_partials(stocks: DataFrame) -> DataFrame:
    """Units per (product, store): repeated rows summed, pairs kept for coverage counts."""
    return stock_rows(stocks).groupBy("product_id", "store_id").agg(F.sum("qty").alias("qty_sum"))
