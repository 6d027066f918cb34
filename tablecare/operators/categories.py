"""Category standardisation: derive spelling maps from observed values, recode
columns through a map, and upper-case categoricals.

A map is a two-column DataFrame ``(lookup_key, canonical)`` with unique keys.  It is
applied with a left join, which Spark turns into a broadcast where the map is small.
A column recoded through the map of its own values needs no join at all: see
``recode_by_rules``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.functions.text import normalize_key


@dataclass(frozen=True)
class MappingRules:
    """Rules that give each lookup key its canonical value; the first match wins.

    In order: a key of exactly ``keep_length`` characters keeps itself; a key equal
    to one of ``aliases[canonical]`` gets that canonical; a key containing one of the
    substrings of a ``contains`` entry gets its canonical; otherwise the key's first
    ``fallback_prefix`` characters, or the whole key when ``fallback_prefix`` is None.
    """

    keep_length: int | None = None
    aliases: tuple[tuple[str, tuple[str, ...]], ...] = ()
    contains: tuple[tuple[tuple[str, ...], str], ...] = ()
    fallback_prefix: int | None = None

    def canonical(self, key: Column) -> Column:
        branches: list[tuple[Column, Column]] = []
        if self.keep_length is not None:
            branches.append((F.length(key) == self.keep_length, key))
        for canonical, spellings in self.aliases:
            branches.append((key.isin(*spellings), F.lit(canonical)))
        for parts, canonical in self.contains:
            cond = None
            for p in parts:
                c = key.contains(p)
                cond = c if cond is None else (cond | c)
            branches.append((cond, F.lit(canonical)))
        if self.fallback_prefix is not None:
            fallback = F.substring(key, 1, self.fallback_prefix)
        else:
            fallback = key
        expr = None
        for cond, value in branches:
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return fallback if expr is None else expr.otherwise(fallback)


# State spellings: a two-letter key is already a code; these names and
# abbreviations have fixed codes; anything else keeps its first two letters.
STATE_RULES = MappingRules(
    keep_length=2,
    aliases=(
        ("CA", ("CALIFORNIA", "CAL")),
        ("NY", ("NEW YORK", "NYC")),
        ("TX", ("TEXAS", "TXS")),
    ),
    fallback_prefix=2,
)

# Department spellings, matched by substring in this order; anything else keeps
# its own upper-cased spelling.
DEPARTMENT_RULES = MappingRules(
    contains=(
        (("HR", "HUMAN"), "HUMAN RESOURCES"),
        (("IT", "TECH"), "TECHNOLOGY"),
        (("FIN", "ACCOUNT"), "FINANCE"),
        (("SALE",), "SALES"),
        (("MARKET", "MKT"), "MARKETING"),
    ),
)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every distinct non-NULL value of each column,
    compared exactly.  One shuffle for all columns together."""
    long = _long_values(df, columns)
    return long.where(F.col("value").isNotNull()).distinct()


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)")


def derive_mapping(df: DataFrame, column: str, rules: MappingRules) -> DataFrame:
    """Map ``(lookup_key, canonical)`` for the observed values of ``column``.

    NULL and empty values are skipped; each other value gives the key formed by
    stripping white space and upper-casing (all-blank values give the key '')."""
    c = F.col(column)
    keys = (
        df.where(c.isNotNull() & (c != F.lit("")))
        .select(normalize_key(c).alias("lookup_key"))
        .distinct()
    )
    return keys.select("lookup_key", rules.canonical(F.col("lookup_key")).alias("canonical"))


def curated_mapping(value_maps: DataFrame, map_name: str) -> DataFrame:
    """Map ``(lookup_key, canonical)`` from a curated ``value_maps`` table.

    Raw spellings are normalised (white space stripped, upper-cased, blank dropped);
    when one normalised spelling has several standard values, the smallest wins."""
    key = F.when(normalize_key("raw_value") != F.lit(""), normalize_key("raw_value"))
    return (
        value_maps.where(F.col("map_name") == F.lit(map_name))
        .select(key.alias("lookup_key"), F.col("standard_value"))
        .where(F.col("lookup_key").isNotNull())
        .groupBy("lookup_key")
        .agg(F.min("standard_value").alias("canonical"))
    )


def recode(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    key: Callable[[Column], Column] = lambda c: c,
    on_hit: Callable[[Column], Column] = lambda canonical: canonical,
    on_miss: Callable[[Column], Column] = lambda value: value,
    skip_if_empty: bool = False,
) -> DataFrame:
    """Replace ``column`` through ``mapping``.

    The lookup key is ``key(column)``; on a hit the value becomes
    ``on_hit(canonical)``, on a miss ``on_miss(value)``; NULL stays NULL.  With
    ``skip_if_empty`` a map without entries leaves the rows as they are.  Columns keep
    their order.
    """
    if skip_if_empty and mapping.isEmpty():
        return df
    side = mapping.select(
        F.col("lookup_key").alias("__lookup_key"),
        F.col("canonical").alias("__canonical"),
        F.lit(True).alias("__hit"),
    )
    original = F.col(column)
    joined = df.withColumn("__key", key(original)).join(
        side, F.col("__key") == F.col("__lookup_key"), "left"
    )
    value = F.when(original.isNull(), original).when(
        F.col("__hit"), on_hit(F.col("__canonical"))
    ).otherwise(on_miss(original))
    return joined.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])


def upper_categoricals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim U+0020 spaces and upper-case each column (Unicode rules)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.upper(F.trim(F.col(c))) for c in present})


def recode_state(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Look the state up upper-cased but untrimmed; a hit gives the upper-cased code,
    a miss the upper-cased value."""
    return recode(df, "state", mapping, key=F.upper, on_hit=F.upper, on_miss=F.upper, skip_if_empty=True)


def recode_department(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Look the department up exactly as it is; a miss leaves it unchanged."""
    return recode(df, "department", mapping, skip_if_empty=True)


def recode_by_rules(
    df: DataFrame, column: str, rules: MappingRules, upper: bool = False
) -> DataFrame:
    """Recode ``column`` as the map derived from its own values would, without that map.

    Every value puts its normalised form into such a map, so a value (upper-cased first
    if ``upper``) is found exactly when it already is its own normalised form."""
    value = F.upper(column) if upper else F.col(column)
    found = F.upper(rules.canonical(value)) if upper else rules.canonical(value)
    return df.withColumn(column, F.when(value == normalize_key(value), found).otherwise(value))


def standardize(
    df: DataFrame, state_map: DataFrame, department_map: DataFrame
) -> DataFrame:
    """Recode state and department, then trim and upper-case both."""
    out = recode_state(df, state_map)
    out = recode_department(out, department_map)
    return upper_categoricals(out, ("department", "state"))


def normalized_or_null(c: Column) -> Column:
    """Strip white space and upper-case; blank becomes NULL."""
    n = normalize_key(c)
    return F.when(n != F.lit(""), n)


def recode_with_curated(df: DataFrame, value_maps: DataFrame) -> DataFrame:
    """Standardise department and state through a curated ``value_maps`` table.

    Values are normalised (white space stripped, upper-cased, blank to NULL); a hit
    gives the standard value, a miss the normalised form."""
    out = df
    for column, map_name in (("state", "state"), ("department", "department")):
        out = recode(
            out,
            column,
            curated_mapping(value_maps, map_name),
            key=normalized_or_null,
            on_miss=normalized_or_null,
        )
    return out


def curated_coverage(
    values: DataFrame,
    value_maps: DataFrame,
    columns: Sequence[str] = ("department", "state"),
) -> DataFrame:
    """How well a curated ``value_maps`` table covers the spellings in ``values``.

    One row per column and normalised spelling (white space stripped, upper-cased;
    NULL and blank skipped): ``n_rows`` carrying it, the curated ``standard_value``
    (NULL when ``value_maps`` has no entry) and ``covered``.  The spellings are
    counted in one aggregation for all columns, combined in each map task.
    """
    key = normalized_or_null(F.col("value"))
    counted = (
        _long_values(values, columns)
        .select("column_name", key.alias("lookup_key"))
        .where(F.col("lookup_key").isNotNull())
        .groupBy("column_name", "lookup_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    maps = None
    for c in columns:
        m = curated_mapping(value_maps, c).select(
            F.lit(c).alias("column_name"), "lookup_key", F.col("canonical").alias("standard_value")
        )
        maps = m if maps is None else maps.unionByName(m)
    return counted.join(maps, ["column_name", "lookup_key"], "left").select(
        "column_name",
        "lookup_key",
        "n_rows",
        "standard_value",
        F.col("standard_value").isNotNull().alias("covered"),
    )


__all__ = [
    "DEPARTMENT_RULES",
    "STATE_RULES",
    "MappingRules",
    "curated_coverage",
    "curated_mapping",
    "derive_mapping",
    "distinct_values",
    "recode",
    "recode_by_rules",
    "recode_department",
    "recode_state",
    "recode_with_curated",
    "standardize",
    "upper_categoricals",
]
