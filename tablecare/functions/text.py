"""Column expressions for text hygiene.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
Three kinds of "white space" matter and are kept apart on purpose:

* ``trim_spaces`` removes only U+0020, like SQL ``TRIM``.
* ``strip_unicode_space`` removes what a general-purpose ``strip`` removes: ASCII
  controls 0x09-0x0D and 0x1C-0x20, U+0085 and every Unicode separator (no-break space,
  ideographic space, line and paragraph separators).
* ``strip_controls`` deletes C0 control characters and DEL anywhere in a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a general-purpose strip() treats as white space (Java regex class).
UNICODE_SPACE_CLASS = r"[\t-\r\x1C-\x20\x85\p{Z}]"
# C0 control characters and DEL.
CONTROL_CLASS = r"[\x00-\x1F\x7F]"

_LEADING_TRAILING_SPACE = rf"\A{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(_col(c))


def blank_to_null(c: str | Column) -> Column:
    """Trim U+0020 spaces; a value that ends empty becomes NULL."""
    trimmed = trim_spaces(c)
    return F.when(trimmed != F.lit(""), trimmed)


def strip_controls(c: str | Column) -> Column:
    """Delete every C0 control character and DEL wherever it stands."""
    return F.regexp_replace(_col(c), CONTROL_CLASS, "")


def hygiene(c: str | Column, controls_first: bool = False) -> Column:
    """Trim spaces, turn empty into NULL, then delete control characters.

    With the default order a value made only of control characters ends as an empty
    string; ``controls_first=True`` deletes them before trimming so it ends as NULL.
    """
    if controls_first:
        return blank_to_null(strip_controls(c))
    return strip_controls(blank_to_null(c))


def strip_unicode_space(c: str | Column) -> Column:
    """Remove leading and trailing white space in the broad, Unicode sense."""
    return F.regexp_replace(_col(c), _LEADING_TRAILING_SPACE, "")


def has_visible_char(c: str | Column) -> Column:
    """True when the value holds at least one character that is not white space."""
    return _col(c).rlike(r"[^\t-\r\x1C-\x20\x85\p{Z}]")


def normalize_key(c: str | Column) -> Column:
    """Strip broad white space and upper-case: the form used as a lookup key."""
    return F.upper(strip_unicode_space(c))
