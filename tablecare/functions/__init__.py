"""Scalar column functions shared by the operators: text hygiene, number reading and
column naming.  Every function returns a built-in Spark ``Column`` expression."""
from tablecare.functions.numbers import (
    clean_number,
    employee_number,
    nan_to_null,
    read_plain_number,
    to_int,
)
from tablecare.functions.text import (
    blank_to_null,
    has_visible_char,
    hygiene,
    normalize_key,
    strip_controls,
    strip_unicode_space,
    trim_spaces,
)

__all__ = [
    "blank_to_null",
    "clean_number",
    "employee_number",
    "has_visible_char",
    "hygiene",
    "nan_to_null",
    "normalize_key",
    "read_plain_number",
    "strip_controls",
    "strip_unicode_space",
    "to_int",
    "trim_spaces",
]
