"""Column expressions that turn free-form text into numbers.

Validation is done with a regular expression before any cast, so a cast never sees a
string it could reject, and the result does not depend on ANSI mode or on the
engine's own leniency (Java's parser accepts ``12d`` and ``Infinity``, for example).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecare.functions.text import strip_unicode_space

# A plain decimal or scientific number: optional sign; digits with an optional
# fractional part, or a fractional part alone; optional exponent.
PLAIN_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# The same, but starting with a digit after the sign.
DIGITS_NUMBER = r"\A[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?\z"
# Well-formed scientific notation: sign, digits, optional fraction, exponent.
SCIENTIFIC = r"\A[+-]?[0-9]+(?:\.[0-9]*)?[eE][+-]?[0-9]+\z"
# What is left of a number once every character but digits, '-' and '.' is gone:
# an optional leading minus, digits with at most one point, at least one digit.
STRIPPED_DECIMAL = r"\A-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
# Characters that survive symbol stripping.
NOT_NUMERIC_CHAR = r"[^0-9.\-]"
# An employee id as the sources send it: optional 'E' prefix, leading zeros, the
# number itself (group 1) and an optional zero fraction such as '.0'.
EMPLOYEE_NUMBER = r"\A[Ee]?0*([0-9]+)(?:\.0*)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_plain_number(c: str | Column) -> Column:
    """The value as a DOUBLE if, stripped of surrounding white space, it is a plain
    decimal or scientific number; otherwise NULL.  ``'$85,000'`` and ``'85k'`` give NULL.
    """
    s = strip_unicode_space(_col(c))
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def clean_number(c: str | Column) -> Column:
    """Read a free-form amount as a DOUBLE.

    Well-formed scientific notation is read as it is (``'1.2E+05'`` is 120000).
    Anything else loses every character except digits, ``-`` and ``.``, and what is
    left must be a simple decimal: ``'$85,000.00'`` is 85000, ``'(500)'`` 500,
    ``'34 yrs'`` 34.  NULL, blank and unreadable values give NULL.
    """
    raw = _col(c)
    s = strip_unicode_space(raw)
    kept = F.regexp_replace(raw, NOT_NUMERIC_CHAR, "")
    return F.when(s.rlike(SCIENTIFIC), s.try_cast("double")).when(
        kept.rlike(STRIPPED_DECIMAL), kept.try_cast("double")
    )


def to_int(d: str | Column) -> Column:
    """Truncate a DOUBLE toward zero to INT; NULL when the result is out of INT range
    (a checked cast: it never raises, whatever the ANSI setting)."""
    return _col(d).try_cast("int")


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL so that sketches and comparisons ignore it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def employee_number(c: str | Column) -> Column:
    """The employee number in an id as sent, as a BIGINT: an ``E`` prefix, leading
    zeros and a zero fraction are ignored (``'E000123'`` and ``'123.0'`` are 123).
    Anything else, a number below 1 or one beyond BIGINT gives NULL."""
    s = _col(c)
    n = F.when(s.rlike(EMPLOYEE_NUMBER), F.regexp_extract(s, EMPLOYEE_NUMBER, 1).try_cast("bigint"))
    return F.when(n >= F.lit(1), n)
