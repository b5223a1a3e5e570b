"""Text and number rules of the reconciliation on hand-made values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftaudit.functions import text as X

NUMBER_CASES = [
    ("1,234.50", 1234.5), ("85%", 85.0), ("85 %", 85.0), ("12abc", 12.0), ("1e3", 1000.0), ("", 0.0), ("-", 0.0),
    ("(5)", 0.0), (".5", 0.5), ("5.", 5.0), ("1e", 1.0), ("1e999", 0.0), ("Infinity", 0.0), (None, 0.0),
    ("+7", 7.0), ("-0.25", -0.25), ("1 234", 1234.0), ("0x10", 0.0), ("\u00a012.5\u3000", 12.5),
]


def test_parse_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_CASES], "raw string")
    got = [r[0] for r in df.select(X.parse_number(F.col("raw"))).collect()]
    assert got == [v for _, v in NUMBER_CASES]


def test_match_key_part(spark):
    # Made-up name with zero-width space, NBSP, tab, doubled spaces and upper case.
    df = spark.createDataFrame([("\u200b  Foo\u00a0\t  BAR  ",), (None,), ("a_b",)], "s string")
    got = [r[0] for r in df.select(X.match_key_part(F.col("s"))).collect()]
    assert got == ["foo bar", "", "a_b"]


def test_js_trim_covers_unicode_spaces(spark):
    df = spark.createDataFrame([("\u00a0\ufeff x y \u2003",)], "s string")
    assert df.select(X.js_trim(F.col("s"))).first()[0] == "x y"


@pytest.mark.parametrize("value,text", [(10.0, "10"), (0.5, "0.5"), (1250.5, "1250.5"), (-3.0, "-3"),
                                        (61.49, "61.49"), (12345678.0, "12345678"), (0.0, "0")])
def test_js_number_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(X.js_number_text(F.col("v"))).first()[0] == text


def test_js_round_percent(spark):
    df = spark.createDataFrame([(1.0, 800.0), (25.0, 27.0), (3.0, 0.0)], "a double, b double")
    got = [r[0] for r in df.select(X.js_round_percent(F.col("a"), F.col("b"))).collect()]
    assert got == [0.13, 92.59, 0.0]
