"""Declarations for the nine retail tables: typed schemas, validator rules,
cleaning profiles and the order in which tables and reports depend on each
other.

Two rule sets exist on purpose.  The validators are read-only and strict
about required fields; the cleaners normalise values first and check what
publishing a cleaned table needs.  They disagree on some inputs (a zero line
price passes validation but fails cleaning, a discount of 1.5 fails
validation but is clamped by cleaning), so they are kept apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

from spokeline.functions import (
    clamp,
    lower_text,
    parse_date,
    parse_double,
    strip_text,
    title_text,
    upper_text,
)
from spokeline.operators.checks import ValidationRules
from spokeline.operators.cleaning import CleanCheck, CleanSpec

TABLES = (
    "brands",
    "categories",
    "customers",
    "shop_orders",
    "order_items",
    "products",
    "staffs",
    "stocks",
    "stores",
)

#: Tables whose CSV feed has another name than the table.
FEED_NAMES = {"shop_orders": "orders"}

REPORTS = ("category_sales", "category_stocks", "product_sales", "product_stocks")

# Typed views of the raw tables, as the CSV readers and cleaners produce them.
_S, _L, _D, _DT = T.StringType(), T.LongType(), T.DoubleType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TYPED_SCHEMAS = {
    "brands": _schema(("brand_id", _L), ("brand_name", _S)),
    "categories": _schema(("category_id", _L), ("category_name", _S)),
    "stores": _schema(
        ("store_id", _L), ("store_name", _S), ("phone", _S), ("email", _S),
        ("street", _S), ("city", _S), ("state", _S), ("zip_code", _S),
    ),
    "staffs": _schema(
        ("staff_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("phone", _S), ("active", _L), ("store_id", _L), ("manager_id", _L),
    ),
    "customers": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("phone", _S),
    ),
    "products": _schema(
        ("product_id", _L), ("product_name", _S), ("brand_id", _L), ("category_id", _L),
        ("model_year", _D), ("list_price", _D),
    ),
    "stocks": _schema(("store_id", _L), ("product_id", _L), ("quantity", _D)),
    "shop_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("order_status", _S),
        ("order_date", _DT), ("required_date", _DT), ("shipped_date", _DT),
    ),
    "order_items": _schema(
        ("order_id", _L), ("item_id", _L), ("product_id", _L),
        ("quantity", _D), ("list_price", _D), ("discount", _D),
    ),
}

# Text columns that carry numbers or dates in the raw feeds.
NUMERIC_TEXT = {
    "products": ("model_year", "list_price"),
    "stocks": ("quantity",),
    "order_items": ("quantity", "list_price", "discount"),
}
DATE_TEXT = {"shop_orders": ("order_date", "required_date", "shipped_date")}


def typed_parsers(table: str) -> dict:
    """Column parsers that turn a raw text field into its typed value."""
    parsers = {c: parse_double for c in NUMERIC_TEXT.get(table, ())}
    parsers.update({c: parse_date for c in DATE_TEXT.get(table, ())})
    return parsers


# Validator rules: required columns must be present and non-null, then the
# further rules run.  Nine tables, 84 checks in all.
VALIDATION_RULES = {
    "brands": ValidationRules("brands", ("brand_id", "brand_name"), (("unique", "brand_id"),)),
    "categories": ValidationRules(
        "categories", ("category_id", "category_name"), (("unique", "category_id"),)
    ),
    "customers": ValidationRules(
        "customers",
        ("customer_id", "first_name", "last_name", "email"),
        (("unique", "customer_id"), ("has_at", "email")),
    ),
    "shop_orders": ValidationRules(
        "shop_orders",
        ("order_id", "customer_id", "order_status", "order_date"),
        (("unique", "order_id"),),
    ),
    "order_items": ValidationRules(
        "order_items",
        ("order_id", "item_id", "product_id", "quantity", "list_price", "discount"),
        (("positive", "quantity"), ("non_negative", "list_price"), ("unit_range", "discount")),
        numeric=("quantity", "list_price", "discount"),
    ),
    "products": ValidationRules(
        "products",
        ("product_id", "product_name", "brand_id", "category_id"),
        (("unique", "product_id"),),
    ),
    "staffs": ValidationRules(
        "staffs",
        ("staff_id", "first_name", "last_name", "email"),
        (("unique", "staff_id"), ("has_at", "email")),
    ),
    "stocks": ValidationRules(
        "stocks", ("store_id", "product_id", "quantity"), (("non_negative", "quantity"),),
        numeric=("quantity",),
    ),
    "stores": ValidationRules("stores", ("store_id", "store_name"), (("unique", "store_id"),)),
}


def _title(c):
    return title_text(strip_text(c))


def _lower(c):
    return lower_text(strip_text(c))


def _upper(c):
    return upper_text(strip_text(c))


def _clamp_unit(c):
    return clamp(parse_double(c), 0.0, 1.0)


CLEAN_SPECS = {
    "brands": CleanSpec(
        "brands",
        {"brand_name": _title},
        (CleanCheck("not_null", "not_null", ("brand_id", "brand_name")), CleanCheck("unique", "unique", ("brand_id",))),
    ),
    "categories": CleanSpec(
        "categories",
        {"category_name": _title},
        (
            CleanCheck("not_null", "not_null", ("category_id", "category_name")),
            CleanCheck("unique", "unique", ("category_id",)),
        ),
    ),
    "staffs": CleanSpec(
        "staffs",
        {"first_name": _title, "last_name": _title, "email": _lower},
        (
            CleanCheck("not_null", "not_null", ("staff_id", "first_name", "last_name", "email")),
            CleanCheck("unique", "unique", ("staff_id",)),
            CleanCheck("unique_email", "unique", ("email",)),
        ),
    ),
    "customers": CleanSpec(
        "customers",
        {"first_name": _title, "last_name": _title, "email": _lower},
        (CleanCheck("complete", "complete"), CleanCheck("unique", "unique", ("customer_id",))),
    ),
    "shop_orders": CleanSpec(
        "shop_orders",
        {
            "order_status": _upper,
            "order_date": parse_date,
            "required_date": parse_date,
            "shipped_date": parse_date,
        },
        (
            CleanCheck("not_null", "not_null", ("order_id", "customer_id", "order_status")),
            CleanCheck("unique", "unique", ("order_id",)),
        ),
    ),
    "order_items": CleanSpec(
        "order_items",
        {"quantity": parse_double, "list_price": parse_double, "discount": _clamp_unit},
        (
            CleanCheck("not_null", "not_null", ("order_id", "item_id", "product_id", "quantity")),
            CleanCheck("positive_quantity", "positive", ("quantity",)),
            CleanCheck("positive_price", "positive", ("list_price",)),
        ),
    ),
    "products": CleanSpec(
        "products",
        {"product_name": _title, "list_price": parse_double, "model_year": parse_double},
        (
            CleanCheck("not_null", "not_null", ("product_id", "product_name", "list_price")),
            CleanCheck("unique", "unique", ("product_id",)),
            CleanCheck("positive_price", "positive", ("list_price",)),
        ),
    ),
    "stocks": CleanSpec(
        "stocks",
        {"quantity": parse_double},
        (CleanCheck("complete", "complete"), CleanCheck("non_negative_quantity", "non_negative", ("quantity",))),
    ),
    "stores": CleanSpec(
        "stores",
        {
            "store_name": _title,
            "street": _title,
            "city": _title,
            "phone": strip_text,
            "email": _lower,
            "state": _upper,
            "zip_code": strip_text,
        },
        (CleanCheck("not_null", "not_null", ("store_id", "store_name")), CleanCheck("unique", "unique", ("store_id",))),
    ),
}

# Direct prerequisites: a table or report can be trusted only when these are.
PREREQUISITES = {
    "brands": (),
    "categories": (),
    "customers": (),
    "stores": (),
    "products": ("brands", "categories"),
    "shop_orders": ("customers",),
    "order_items": ("products", "shop_orders"),
    "stocks": ("stores", "products"),
    "staffs": ("stores",),
    "category_sales": ("categories", "products", "order_items"),
    "category_stocks": ("categories", "products", "stocks"),
    "product_sales": ("products", "order_items"),
    "product_stocks": ("products", "stocks"),
}


def transitive_prerequisites(name: str) -> tuple[str, ...]:
    """Every table ``name`` depends on, directly or through other tables."""
    seen: list[str] = []
    stack = list(PREREQUISITES[name])
    while stack:
        item = stack.pop()
        if item not in seen:
            seen.append(item)
            stack.extend(PREREQUISITES[item])
    return tuple(sorted(seen))


# The raw tables as they arrive: ids and flags are integers, everything else
# is text (numbers and dates included).  ``True`` marks a text column.
RAW_COLUMNS = {
    "brands": (("brand_id", False), ("brand_name", True)),
    "categories": (("category_id", False), ("category_name", True)),
    "customers": (
        ("customer_id", False), ("first_name", True), ("last_name", True), ("email", True), ("phone", True),
    ),
    "shop_orders": (
        ("order_id", False), ("customer_id", False), ("order_status", True),
        ("order_date", True), ("required_date", True), ("shipped_date", True),
    ),
    "order_items": (
        ("order_id", False), ("item_id", False), ("product_id", False),
        ("quantity", True), ("list_price", True), ("discount", True),
    ),
    "products": (
        ("product_id", False), ("product_name", True), ("brand_id", False), ("category_id", False),
        ("model_year", True), ("list_price", True),
    ),
    "staffs": (
        ("staff_id", False), ("first_name", True), ("last_name", True), ("email", True), ("phone", True),
        ("active", False), ("store_id", False), ("manager_id", False),
    ),
    "stocks": (("store_id", False), ("product_id", False), ("quantity", True)),
    "stores": (
        ("store_id", False), ("store_name", True), ("phone", True), ("email", True),
        ("street", True), ("city", True), ("state", True), ("zip_code", True),
    ),
}
