"""Data-quality rules: per-row flags, an overall verdict and a score.

Failing rows are annotated, never dropped.  A flag is ``True`` (passes), ``False``
(fails) or NULL (cannot be judged, e.g. an id that is not a number).
"""

from __future__ import annotations

import uuid

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablecare.functions.numbers import DIGITS_NUMBER
from tablecare.functions.text import trim_spaces
from tablecare.sources.parquet import WriteResult, WriteVerificationError, write_parquet


def in_range(c: str, lo: float, hi: float) -> Column:
    """Missing, or within ``lo``..``hi`` inclusive."""
    return F.col(c).isNull() | F.col(c).between(lo, hi)


def at_least_number(c: str, minimum: float = 1) -> Column:
    """Present and a number of at least ``minimum``.  A missing value fails; text
    that is not a number (``'E123'``) cannot be judged and gives NULL."""
    number = F.when(F.col(c).rlike(DIGITS_NUMBER), F.col(c).try_cast("double"))
    return F.when(F.col(c).isNull(), F.lit(False)).otherwise(number >= F.lit(minimum))


def min_length(c: str, n: int = 2) -> Column:
    """Present and at least ``n`` characters long once U+0020 spaces are trimmed."""
    return F.col(c).isNotNull() & (F.length(trim_spaces(c)) >= n)


@dataclass(frozen=True)
class Rule:
    """A named per-row check that yields the flag column ``name``."""

    name: str
    check: Callable[[], Column]


# The employee rules, in output order: age 18-70, salary 1,000-500,000,
# bonus 0-200,000, id a number of at least 1, name at least two characters.
EMPLOYEE_RULES: tuple[Rule, ...] = (
    Rule("dq_age_ok", lambda: in_range("age", 18, 70)),
    Rule("dq_salary_ok", lambda: in_range("salary", 1000, 500000)),
    Rule("dq_bonus_ok", lambda: in_range("bonus", 0, 200000)),
    Rule("dq_employee_id_ok", lambda: at_least_number("employee_id", 1)),
    Rule("dq_name_ok", lambda: min_length("employee_name", 2)),
)


def add_flags(df: DataFrame, rules: Sequence[Rule] = EMPLOYEE_RULES) -> DataFrame:
    return df.withColumns({r.name: r.check() for r in rules})


def status(flags: Sequence[str], require: str = "any") -> Column:
    """``'PASS'`` or ``'FAIL'``.

    ``require='any'``: passes when at least one flag is true (NULL flags ignored).
    ``require='all'``: passes only when every flag is true."""
    if require == "any":
        ok = reduce(or_, [F.coalesce(F.col(f), F.lit(False)) for f in flags])
    elif require == "all":
        ok = reduce(and_, [F.coalesce(F.col(f), F.lit(False)) for f in flags])
    else:
        raise ValueError("require must be 'any' or 'all'")
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def score(flags: Sequence[str]) -> Column:
    """Percentage of flags that are true, rounded half up to two decimals; NULL if
    any flag is NULL."""
    passed = reduce(lambda a, b: a + b, [F.col(f).cast("int") for f in flags])
    return F.round(passed / F.lit(float(len(flags))) * 100.0, 2)


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule] = EMPLOYEE_RULES,
    require: str = "any",
    with_status: bool = True,
    with_score: bool = True,
) -> DataFrame:
    """Add one flag per rule, then ``dq_status`` and ``dq_score``."""
    names = [r.name for r in rules]
    out = add_flags(df, rules)
    extra = {}
    if with_status:
        extra["dq_status"] = status(names, require)
    if with_score:
        extra["dq_score"] = score(names)
    return out.withColumns(extra) if extra else out


def summary(df: DataFrame) -> DataFrame:
    """Rows per ``dq_status`` value: ``(dq_status, n)``."""
    return df.groupBy("dq_status").agg(F.count(F.lit(1)).alias("n"))


def failures_by_rule(df: DataFrame, rules: Sequence[Rule] = EMPLOYEE_RULES) -> DataFrame:
    """Per rule flag, rows where it is true, false or NULL: one pass over the rows."""
    aggs = []
    for r in rules:
        f = F.col(r.name)
        aggs += [
            F.count_if(f).alias(f"{r.name}__t"),
            F.count_if(~f).alias(f"{r.name}__f"),
            F.count_if(f.isNull()).alias(f"{r.name}__n"),
        ]
    wide = df.agg(*aggs)
    stacked = ", ".join(
        f"'{r.name}', `{r.name}__t`, `{r.name}__f`, `{r.name}__n`" for r in rules
    )
    return wide.selectExpr(
        f"stack({len(rules)}, {stacked}) as (rule, n_true, n_false, n_null)"
    )


def failures_by_group(
    df: DataFrame, group: str, rules: Sequence[Rule] = EMPLOYEE_RULES
) -> DataFrame:
    """Per value of ``group`` (NULL is a group too): rows, ``FAIL`` rows, their share
    in percent, rows that fail the strict verdict (some rule false or not judged,
    ``n_fail_strict``), and per rule the rows whose flag is false
    (``n_<rule>_false``).

    One aggregation, combined in every map task before its shuffle, so a group that
    holds most rows costs no more than the others."""
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("dq_status") == F.lit("FAIL")).alias("n_fail"),
        F.count_if(status([r.name for r in rules], "all") == F.lit("FAIL")).alias(
            "n_fail_strict"
        ),
    ]
    aggs += [F.count_if(~F.col(r.name)).alias(f"n_{r.name}_false") for r in rules]
    per_group = df.groupBy(group).agg(*aggs)
    return per_group.select(
        group,
        "n_rows",
        "n_fail",
        F.round(F.col("n_fail") / F.col("n_rows") * 100.0, 2).alias("fail_pct"),
        "n_fail_strict",
        *[f"n_{r.name}_false" for r in rules],
    )


@dataclass(frozen=True)
class SplitResult:
    rows_in: int
    clean: WriteResult
    quarantine: WriteResult


def split_by_verdict(df: DataFrame, clean_path: str, quarantine_path: str) -> SplitResult:
    """Write rows whose ``dq_status`` is ``'FAIL'`` to ``quarantine_path`` and all
    others to ``clean_path``, both overwritten and verified.

    The input rows are counted while the clean folder is written; if the two
    folders together do not hold every input row, ``WriteVerificationError`` is
    raised."""
    seen = Observation(f"tablecare_split_input_{uuid.uuid4().hex}")
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    failed = F.col("dq_status") == F.lit("FAIL")
    clean = write_parquet(counted.where(~failed | F.col("dq_status").isNull()), clean_path)
    quarantine = write_parquet(df.where(failed), quarantine_path)
    rows_in = int(seen.get["rows"])
    if clean.rows_read_back + quarantine.rows_read_back != rows_in:
        raise WriteVerificationError(
            f"{rows_in} input rows but {clean.rows_read_back} clean and "
            f"{quarantine.rows_read_back} quarantined rows were written"
        )
    return SplitResult(rows_in, clean, quarantine)


def outcome(flag: Column) -> Column:
    """``'T'``, ``'F'`` or ``'N'`` for a true, false or NULL flag."""
    return F.when(flag, F.lit("T")).when(~flag, F.lit("F")).otherwise(F.lit("N"))


def rule_patterns(df: DataFrame, rules: Sequence[Rule] = EMPLOYEE_RULES) -> DataFrame:
    """Rows per combination of rule outcomes: ``(pattern, n_rows, dq_status)``.

    ``pattern`` has one letter per rule in rule order (``T`` true, ``F`` false,
    ``N`` cannot be judged), e.g. ``TTTNF``.  Shows which rules fail together."""
    pattern = F.concat(*[outcome(F.col(r.name)) for r in rules])
    return df.groupBy(pattern.alias("pattern"), F.col("dq_status")).agg(
        F.count(F.lit(1)).alias("n_rows")
    ).select("pattern", "dq_status", "n_rows")
