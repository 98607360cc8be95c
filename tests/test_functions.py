import random
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokeline.functions import (
    WHITESPACE,
    clamp,
    null_if_missing,
    parse_date,
    parse_decimal,
    parse_double,
    round_decimal,
    round_ratio,
    strip_text,
    title_text,
)


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_become_null(spark):
    tokens = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
              "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
    assert _one(spark, tokens, null_if_missing) == [None] * len(tokens)
    assert _one(spark, [" NULL", "none", "x"], null_if_missing) == [" NULL", "none", "x"]


def test_strip_removes_unicode_white_space(spark):
    assert _one(spark, ["\ta\n", " a　", "  a  ", "a b"], strip_text) == ["a", "a", "a", "a b"]


def test_title_case_follows_cased_runs(spark):
    got = _one(spark, ["girl's 3i (16-inch) EQ", "o'neil-smith a/b", "ǆemal", None], title_text)
    assert got == ["Girl'S 3I (16-Inch) Eq", "O'Neil-Smith A/B", "ǅemal", None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=string.ascii_letters + string.digits + " '-/(\t éÉß", max_size=12), min_size=1, max_size=20))
def test_title_and_strip_match_python(spark, values):
    got_title = _one(spark, values, title_text)
    got_strip = _one(spark, values, strip_text)
    assert got_title == [v.title() for v in values]
    assert got_strip == [v.strip(WHITESPACE) for v in values]


def test_number_parsing(spark):
    values = [" 12 ", "1.0", "1e3", "-1", ".5", "5.", "abc", "1,000", "1d", "0x1p3", "NaN", "3d", "", None, "+2"]
    got = _one(spark, values, parse_double)
    assert got == [12.0, 1.0, 1000.0, -1.0, 0.5, 5.0, None, None, None, None, None, None, None, None, 2.0]
    assert [str(x) if x is not None else None for x in _one(spark, ["0.125", "1e0"], parse_decimal)] == ["0.12500000", "1.00000000"]


def test_date_parsing_is_strict(spark):
    got = _one(spark, ["2016-01-03", " 2016-01-03\t", "2016-02-30", "01/04/2016", "2016-01-04 10:15:00", "2016-1-3", None], parse_date)
    assert [str(d) if d else None for d in got] == ["2016-01-03", "2016-01-03", None, None, None, None, None]


def test_clamp_keeps_null(spark):
    assert _one(spark, [-1.0, 0.5, 2.0, None], lambda c: clamp(c, 0.0, 1.0), "double") == [0.0, 0.5, 1.0, None]


def test_round_half_even_from_decimal(spark):
    got = _one(spark, ["0.125", "0.135", "0.545", "1.015", "-0.125"], lambda c: round_decimal(c.cast("decimal(10,4)")))
    # From the exact decimal: 0.545 and 1.015 are true ties (binary floats are not).
    assert got == [0.12, 0.14, 0.54, 1.02, -0.12]


def test_round_ratio_is_exact_near_ties(spark):
    rows = [(1, 8), (3, 8), (5, 8), (1, 3), (2, 3), (-5, 8), (10, 0), (None, 3), (2, 400), (6, 400)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n").cast("decimal(20,4)"), F.col("d"), 2)).collect()]
    assert got == [0.12, 0.38, 0.62, 0.33, 0.67, -0.62, None, None, 0.0, 0.02]


def test_round_ratio_matches_fractions(spark):
    from fractions import Fraction

    rng = random.Random(5)
    rows = [(rng.randint(-10**6, 10**6), rng.randint(1, 5000)) for _ in range(400)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n").cast("decimal(20,2)") / 100, F.col("d"), 2)).collect()]
    for (n, d), value in zip(rows, got):
        exact = Fraction(n, 100) / d * 100
        assert value == float(round(exact)) / 100
