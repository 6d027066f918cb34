"""Column functions on small rows built here, including odd values."""

import math

import pytest
from pyspark.sql import functions as F

from tablecare.functions import (
    clean_number,
    employee_number,
    hygiene,
    normalize_key,
    read_plain_number,
    strip_unicode_space,
    to_int,
)


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_hygiene_trims_spaces_then_deletes_controls(spark):
    values = [" a ", "", " ", "a\tb", "\t", "\t a", None, " x ", "line\n", "A\x7fB"]
    got = one_column(spark, values, hygiene)
    assert got == ["a", None, None, "ab", "", " a", None, " x ", "line", "AB"]


def test_hygiene_controls_first_gives_null_for_control_only(spark):
    got = one_column(spark, ["\t", " \t "], lambda c: hygiene(c, controls_first=True))
    assert got == [None, None]


def test_clean_number(spark):
    values = [
        "$85,000.00", "85,000", "1.2E+05", "(500)", "85k", "USD 85000", " 85000 ",
        "n/a", "unknown", "34 yrs", "30.7", "", None, "-100", "-", "1.2.3", "Rs. 500",
        "1.0E7", "250,000", "  ", "1e3",
    ]
    got = one_column(spark, values, clean_number)
    assert got == [
        85000.0, 85000.0, 120000.0, 500.0, 85.0, 85000.0, 85000.0,
        None, None, 34.0, 30.7, None, None, -100.0, None, None, 0.5,
        10000000.0, 250000.0, None, 1000.0,
    ]


def test_read_plain_number_is_strict(spark):
    values = ["$85,000.00", "85,000", "85k", "(500)", "n/a", "1.2E+05", " 85000 ", ".5", "5.", "+3", "E1", "12d", "Infinity"]
    got = one_column(spark, values, read_plain_number)
    assert got == [None, None, None, None, None, 120000.0, 85000.0, 0.5, 5.0, 3.0, None, None, None]


def test_to_int_truncates_and_bounds(spark):
    values = [30.7, -30.7, 2147483647.9, 2147483648.0, -2147483648.0, -2147483649.0, None]
    got = one_column(spark, values, to_int, "double")
    assert got == [30, -30, 2147483647, None, -2147483648, None, None]


def test_strip_unicode_space_and_key(spark):
    values = ["  texas \t", "São Paulo", "  ", "x"]
    assert one_column(spark, values, strip_unicode_space) == ["texas", "São Paulo", "", "x"]
    assert one_column(spark, values, normalize_key) == ["TEXAS", "SÃO PAULO", "", "X"]


def test_nan_never_reaches_cast(spark):
    got = one_column(spark, ["NaN", "nan"], clean_number)
    assert all(v is None or not math.isnan(v) for v in got)


def test_employee_number(spark):
    values = [
        "123", "000123", "E000123", "e123", "123.0", "123.", "123.00", "0", "000",
        "-5", "12.5", "E", "", "abc", "1 23", None, "9223372036854775807",
        "9223372036854775808", "99999999999999999999",
    ]
    assert one_column(spark, values, employee_number) == [
        123, 123, 123, 123, 123, 123, 123, None, None,
        None, None, None, None, None, None, None, 9223372036854775807,
        None, None,
    ]
