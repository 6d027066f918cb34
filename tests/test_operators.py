"""Operators on small tables built here, with edge and odd rows."""

import datetime as dt
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecare.operators import batches, categories, dedup, enrich, outliers, profile, quality

PREPARED = (
    "employee_id string, employee_name string, department string, state string, "
    "salary double, age int, bonus double, updated_at timestamp"
)


def rows_of(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_quality_rules_edges(spark):
    data = [
        ("1", "Al", None, None, 1000.0, 18, 0.0, None),
        ("0", "X", None, None, 999.99, 17, -0.01, None),
        ("-3", "", None, None, 500000.01, 71, 200000.01, None),
        ("0.5", None, None, None, 500000.0, 70, 200000.0, None),
        ("E1", " A ", None, None, None, None, None, None),
        ("3000000000", "Bob", None, None, None, None, None, None),
        ("000123", "Bo", None, None, None, None, None, None),
        (None, None, None, None, None, None, None, None),
    ]
    df = quality.apply_rules(spark.createDataFrame(data, PREPARED))
    got = rows_of(df, "dq_age_ok", "dq_salary_ok", "dq_bonus_ok", "dq_employee_id_ok",
                  "dq_name_ok", "dq_status", "dq_score")
    assert got == [
        (True, True, True, True, True, "PASS", 100.0),
        (False, False, False, False, False, "FAIL", 0.0),
        (False, False, False, False, False, "FAIL", 0.0),
        (True, True, True, False, False, "PASS", 60.0),
        (True, True, True, None, False, "PASS", None),
        (True, True, True, True, True, "PASS", 100.0),
        (True, True, True, True, True, "PASS", 100.0),
        (True, True, True, False, False, "PASS", 60.0),
    ]
    strict = quality.apply_rules(spark.createDataFrame(data, PREPARED), require="all")
    assert [r["dq_status"] for r in strict.collect()] == [
        "PASS", "FAIL", "FAIL", "FAIL", "FAIL", "PASS", "PASS", "FAIL"
    ]


def test_failures_by_group_matches_row_counts(spark):
    data = [
        ("1", "Al", "SALES", None, 1000.0, 18, 0.0, None),
        ("0", "X", "SALES", None, 999.99, 17, -0.01, None),
        ("E1", " A ", "SALES", None, None, None, None, None),
        ("-3", "", None, None, 500000.01, 71, 200000.01, None),
        (None, None, None, None, None, None, None, None),
        ("7", "Bo", "", None, None, 40, None, None),
    ]
    rows = quality.apply_rules(spark.createDataFrame(data, PREPARED))
    flagged = rows.collect()
    rules = [r.name for r in quality.EMPLOYEE_RULES]
    want = {}
    for r in flagged:
        g = want.setdefault(r["department"], [0, 0, 0] + [0] * len(rules))
        g[0] += 1
        g[1] += r["dq_status"] == "FAIL"
        g[2] += not all(r[f] is True for f in rules)
        for i, f in enumerate(rules):
            g[3 + i] += r[f] is False
    got = quality.failures_by_group(rows, "department").collect()
    assert {r["department"]: [r["n_rows"], r["n_fail"], r["n_fail_strict"]]
            + [r[f"n_{f}_false"] for f in rules] for r in got} == want
    pct = {r["department"]: r["fail_pct"] for r in got}
    assert pct == {"SALES": 33.33, None: 50.0, "": 0.0}


def test_enrichment_edges(spark):
    data = [
        (50000.0, 5000.0, 24), (50000.0, None, 25), (None, 5000.0, 35), (0.0, 5000.0, 45),
        (None, None, 55), (49999.99, 0.0, None), (100000.0, None, -3), (200000.0, None, 54),
    ]
    df = enrich.enrich(spark.createDataFrame(data, "salary double, bonus double, age int"))
    got = rows_of(df, "total_compensation", "bonus_percentage", "age_group", "compensation_tier")
    assert got == [
        (55000.0, 10.0, "Under 25", "Mid"),
        (50000.0, None, "25-34", "Mid"),
        (5000.0, 0.0, "35-44", "Entry"),
        (5000.0, 0.0, "45-54", "Entry"),
        (0.0, 0.0, "55+", "Entry"),
        (49999.99, 0.0, "55+", "Entry"),
        (100000.0, None, "Under 25", "Senior"),
        (200000.0, None, "45-54", "Executive"),
    ]


def test_audit_is_one_instant(spark):
    ts = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    df = enrich.audit(spark.range(5), "hr_main", "batch-1", ts)
    got = {tuple(r) for r in df.select("source_system", "batch_id", "ingestion_ts", "etl_version").collect()}
    assert got == {("hr_main", "batch-1", dt.datetime(2026, 1, 2, 3, 4, 5), "2.0")}


def test_outlier_flags_and_removal(spark):
    fences = {"v": outliers.Fence(4, 10.0, 20.0), "w": outliers.Fence(0, None, None)}
    assert (fences["v"].lower, fences["v"].upper) == (-5.0, 35.0)
    df = spark.createDataFrame(
        [(1, 35.0, 1.0), (2, 35.01, None), (3, None, None), (4, -5.0, 2.0), (5, -5.01, 3.0)],
        "i int, v double, w double",
    )
    flagged = outliers.flag(df, fences)
    assert rows_of(flagged.orderBy("i"), "outlier_v", "outlier_w") == [
        (False, None), (True, None), (None, None), (False, None), (True, None)
    ]
    kept = outliers.remove(flagged, ["outlier_v", "outlier_w"])
    assert sorted(r["i"] for r in kept.collect()) == [1, 3, 4]
    counts = {r["column_name"]: (r["n_values"], r["n_low"], r["n_high"])
              for r in outliers.counts(df, fences).collect()}
    assert counts == {"v": (4, 1, 1), "w": (3, 0, 0)}


def brute_quantile(values, p):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    if not vals:
        return None
    return vals[max(1, math.ceil(p * len(vals))) - 1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=0, max_size=60),
       st.integers(1, 7))
def test_exact_quantiles_match_brute_force(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values] or [], "x double").repartition(parts)
    got = outliers.exact_quantiles(df, ["x"], (0.25, 0.75), partitions=4)
    n, (q1, q3) = got["x"]
    assert n == sum(v is not None for v in values)
    assert q1 == brute_quantile(values, 0.25)
    assert q3 == brute_quantile(values, 0.75)


def test_exact_quantiles_over_several_ranges(spark):
    rng = random.Random(7)
    values = [float(rng.randint(0, 5000)) for _ in range(20000)] + [float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    _, (q1, q3) = outliers.exact_quantiles(df, ["x"], partitions=8)["x"]
    assert q1 == brute_quantile(values, 0.25)
    assert q3 == brute_quantile(values, 0.75)


def test_exact_quantiles_hot_value_and_several_columns(spark):
    rng = random.Random(11)
    # x: most values on one number, the rest spread; y: all distinct.
    xs = [7.0] * 6000 + [float(rng.randint(-3000, 3000)) for _ in range(4000)]
    rng.shuffle(xs)
    ys = [float(i) * 1.5 for i in range(len(xs))]
    rows = [(x, y) for x, y in zip(xs, ys)] + [(None, None), (float("nan"), 1e9)]
    df = spark.createDataFrame(rows, "x double, y double").repartition(6)
    got = outliers.exact_quantiles(
        df, ["x", "y"], (0.1, 0.25, 0.5, 0.75, 0.99), partitions=5
    )
    for name, column in (("x", xs + [None]), ("y", ys + [None, 1e9])):
        n, qs = got[name]
        assert n == sum(v is not None for v in column)
        assert qs == [brute_quantile(column, p) for p in (0.1, 0.25, 0.5, 0.75, 0.99)]


def test_group_fences_hot_group_and_empty_column(spark):
    hot = [("A", float(v % 50), None) for v in range(5000)] + [("A", 1000.0, None)]
    small = [("B", 1.0, 2.0), ("B", 2.0, float("nan")), (None, None, 5.0), (None, -40.0, 5.0)]
    df = spark.createDataFrame(hot + small, "g string, x double, y double").repartition(7)
    got = {(r["g"], r["column_name"]): r for r in outliers.group_fences(df, "g", ["x", "y"]).collect()}
    assert set(got) == {(g, c) for g in ("A", "B", None) for c in ("x", "y")}
    a = got[("A", "x")]
    assert a["n_values"] == 5001 and a["n_high"] == 1 and a["n_low"] == 0
    assert got[("A", "y")]["n_values"] == 0 and got[("A", "y")]["q1"] is None
    assert got[("A", "y")]["n_low"] == got[("A", "y")]["n_high"] == 0
    assert got[("B", "y")]["n_values"] == 1
    assert got[(None, "x")]["n_values"] == 1 and got[(None, "y")]["n_values"] == 2


def test_approx_quartiles_rank_error(spark):
    rng = random.Random(3)
    values = [rng.gauss(0, 1) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    fence = outliers.approx_quartiles(df, ["x"], 0.05)["x"]
    s = sorted(values)
    n = len(s)
    for p, q in ((0.25, fence.q1), (0.75, fence.q3)):
        assert q in s
        rank = s.index(q) + 1
        assert math.floor((p - 0.05) * n) <= rank <= math.ceil((p + 0.05) * n)


def test_dedup_latest_keeps_newest_whole_row(spark):
    t = lambda d: dt.datetime(2026, 1, d)
    data = [
        ("1", "A", "HR", "CA", 1.0, 30, 0.0, t(1)),
        ("1", "A", "IT", "NY", 2.0, 31, 0.0, t(3)),
        ("1", "A", "FIN", "TX", 3.0, 32, 0.0, None),
        (None, "B", "HR", None, 4.0, None, None, None),
        (None, "B", "OPS", None, 5.0, None, None, t(2)),
        ("2", None, "X", None, None, None, None, None),
        ("2", None, "Y", None, None, None, None, None),
        ("1", "a", "Z", None, None, None, None, t(9)),
    ]
    df = spark.createDataFrame(data, PREPARED).repartition(3)
    out = dedup.dedup_latest(df, ["employee_id", "employee_name"], "updated_at")
    assert out.columns == df.columns
    got = {(r["employee_id"], r["employee_name"]): r for r in out.collect()}
    assert len(got) == 4
    assert got[("1", "A")]["department"] == "IT" and got[("1", "A")]["salary"] == 2.0
    assert got[(None, "B")]["department"] == "OPS"
    assert got[("2", None)]["department"] in ("X", "Y")
    assert tuple(got[("1", "a")])[2] == "Z"
    by_key = dedup.dedup_by_key(df, ["employee_id", "employee_name"])
    whole = {tuple(r) for r in df.collect()}
    kept = by_key.collect()
    assert len(kept) == 4 and all(tuple(r) in whole for r in kept)


def test_repeated_keys(spark):
    t = dt.datetime(2026, 1, 1)
    data = [("1", "A", None, None, 1.0, None, None, t)] * 3 + [
        ("1", "A", None, None, 2.0, None, None, None),
        (None, None, None, None, None, None, None, None),
        (None, None, None, None, None, None, None, None),
        ("2", "B", None, None, None, None, None, None),
    ]
    out = dedup.repeated_keys(spark.createDataFrame(data, PREPARED), ["employee_id", "employee_name"], "updated_at")
    got = sorted(rows_of(out, "employee_id", "n_rows", "n_distinct", "latest_updated_at"), key=str)
    assert got == [("1", 4, 2, t), (None, 2, 1, None)]


def test_derived_maps_and_recode(spark):
    states = ["California", "cal", "nyc", "TXS", "Nevada", "x", " texas ", "", None, "  ", "São Paulo", "CALIF."]
    df = spark.createDataFrame([(s,) for s in states], "state string")
    m = categories.derive_mapping(df, "state", categories.STATE_RULES)
    got = dict(rows_of(m, "lookup_key", "canonical"))
    assert got == {"CALIFORNIA": "CA", "CAL": "CA", "NYC": "NY", "TXS": "TX", "NEVADA": "NE",
                   "X": "X", "TEXAS": "TX", "": "", "SÃO PAULO": "SÃ", "CALIF.": "CA"}
    recoded = categories.recode_state(df, m)
    assert sorted((r["state"] for r in recoded.collect()), key=repr) == sorted(
        ["CA", "CA", "NY", "TX", "NE", "X", " TEXAS ", "", None, "  ", "SÃ", "CA"], key=repr
    )
    depts = ["HR", "hr", "Tech", "AUDIT", "FINTECH", "ACCOUNTING", "PRESALES", "MKT", "Legal",
             "Digital Marketing", "N/A", None]
    ddf = spark.createDataFrame(list(enumerate(depts)), "id int, department string")
    dm = categories.derive_mapping(ddf, "department", categories.DEPARTMENT_RULES)
    out = categories.upper_categoricals(categories.recode_department(ddf, dm), ["department"])
    assert [r["department"] for r in sorted(out.collect())] == [
        "HUMAN RESOURCES", "HR", "TECH", "TECHNOLOGY", "TECHNOLOGY", "FINANCE", "SALES",
        "MARKETING", "LEGAL", "DIGITAL MARKETING", "N/A", None,
    ]


def test_recode_with_empty_map_leaves_rows(spark):
    df = spark.createDataFrame([("a",), (None,), ("",)], "state string")
    m = categories.derive_mapping(df.where("false"), "state", categories.STATE_RULES)
    assert [r[0] for r in categories.recode_state(df, m).collect()] == ["a", None, ""]


def test_recode_by_rules_equals_the_map_of_the_same_values(spark):
    values = ["hr", "HR", " HR", "it ", "\u00a0Tech", "", "  ", "Texas", "TEXAS", " texas", "ny", "NY ", "ß", "\tCA", None]
    for column, rules, upper, recode in (
        ("department", categories.DEPARTMENT_RULES, False, categories.recode_department),
        ("state", categories.STATE_RULES, True, categories.recode_state),
    ):
        df = spark.createDataFrame([(v,) for v in values], f"{column} string")
        by_map = recode(df, categories.derive_mapping(df, column, rules))
        by_rules = categories.recode_by_rules(df, column, rules, upper)
        assert sorted(by_map.collect(), key=repr) == sorted(by_rules.collect(), key=repr)


def test_curated_map_without_entries_still_normalises(spark):
    maps = spark.createDataFrame([], "map_name string, raw_value string, standard_value string")
    df = spark.createDataFrame([(" texas ", "x ")], "state string, department string")
    assert rows_of(categories.recode_with_curated(df, maps), "state", "department") == [("TEXAS", "X")]


def test_positive_id_reads_only_plain_digits(spark):
    df = spark.createDataFrame([(v,) for v in ("1", "0.5", "1.", "2e3", ".5", "\u00a0123", "E1", None)], "employee_id string")
    out = df.select(quality.at_least_number("employee_id")).collect()
    assert [r[0] for r in out] == [True, False, True, True, None, None, None, False]


def test_curated_maps(spark):
    maps = spark.createDataFrame(
        [("state", "CALIFORNIA ", "CA"), ("state", "california", "CB"), ("state", "NY", "NY"),
         ("state", "NY", "NY"), ("department", "hr", "HUMAN RESOURCES"), ("state", "  ", "ZZ")],
        "map_name string, raw_value string, standard_value string",
    )
    df = spark.createDataFrame(
        [(" california", "HR "), ("ny", "it"), (None, None), (" ", "x")],
        "state string, department string",
    )
    out = categories.recode_with_curated(df, maps)
    assert rows_of(out, "state", "department") == [
        ("CA", "HUMAN RESOURCES"), ("NY", "IT"), (None, None), (None, "X")
    ]


def test_profile_reports_on_empty_and_small_tables(spark):
    empty = spark.createDataFrame([], "a string, b string")
    assert rows_of(profile.nulls(empty), "column_name", "null_count", "null_pct") == [
        ("a", 0, 0.0), ("b", 0, 0.0)
    ]
    df = spark.createDataFrame([("x", None), ("x", None), ("x", "y")], "a string, b string")
    assert rows_of(profile.nulls(df), "column_name", "null_count", "null_pct") == [
        ("a", 0, 0.0), ("b", 2, 66.67)
    ]
    dup = profile.duplicates(df).first()
    assert (dup["n_rows"], dup["n_distinct"], dup["duplicate_count"], dup["has_duplicates"]) == (3, 2, 1, True)
    card = profile.cardinality(spark.createDataFrame([("CA",), ("CA",), ("ca",), (None,)], "state string"), ["state"])
    assert rows_of(card, "column_name", "n_distinct") == [("state", 3)]
    e = profile.cardinality(empty, ["a"])
    assert rows_of(e, "column_name", "n_distinct") == [("a", 0)]


def test_numeric_dirt(spark):
    values = ["30 yrs", "-", "", "$1,200", "1.2.3", None, "12", " 1 "]
    df = spark.createDataFrame([(v,) for v in values], "salary string")
    r = profile.numeric_dirt(df, ["salary"]).first()
    assert (r["n_special"], r["n_unparseable"], r["dirty"]) == (3, 4, True)


def test_top_values_and_variations(spark):
    vals = ["CA"] * 3 + ["NY"] * 3 + ["TX"] * 2 + [f"S{i:02d}" for i in range(9)] + ["ny"] + [None] * 5
    df = spark.createDataFrame([(v, "X") for v in vals], "state string, department string")
    top = profile.top_values(df, ["state", "department"], 10)
    state = [(r["rank"], r["value"], r["n"]) for r in top.where("column_name = 'state'").orderBy("rank").collect()]
    assert state[:3] == [(1, "CA", 3), (2, "NY", 3), (3, "TX", 2)]
    assert len(state) == 10 and state[-1][1] == "S06"
    var = dict(rows_of(profile.variations(top, ["state", "department"]), "column_name", "has_variations"))
    assert var == {"state": False, "department": False}


def late_brute(rows):
    out = {}
    for a in rows:
        for b in rows:
            same = (a[0], a[1]) == (b[0], b[1])
            if same and b[2] > a[2] and b[4] < a[4]:
                k = (a[0], a[1], a[2], a[3])
                out[k] = max(out.get(k, b[2]), b[2])
    return out


def test_late_rows_match_pairwise_definition(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    land = {b: base + dt.timedelta(days=rng.randint(0, 5)) for b in range(8)}
    rows = []
    for _ in range(300):
        b = rng.randrange(8)
        key = rng.choice([("1", "A"), ("2", "B"), (None, "C"), ("1", None)])
        rows.append((key[0], key[1], base + dt.timedelta(hours=rng.randint(0, 40)), b, land[b]))
    df = spark.createDataFrame(
        rows, "employee_id string, employee_name string, updated_at timestamp, batch_id long, landed_at timestamp"
    ).repartition(4)
    got = {(r[0], r[1], r[2], r[3]): r[4] for r in batches.late_rows(df, ["employee_id", "employee_name"]).collect()}
    assert got == late_brute(rows)


def test_reconcile_batches(spark):
    t = dt.datetime(2026, 1, 1)
    manifest = spark.createDataFrame(
        [(1, 1, "HR_MAIN", t, "FAILED", "f"), (1, 2, "hr_main", t, "LANDED", "f"),
         (2, 1, "hr_export", t, "FAILED", "g"), (3, 1, "hr_main", t, "LANDED", "h")],
        "batch_id long, attempt int, source_system string, landed_at timestamp, status string, file_path string",
    )
    main = spark.createDataFrame([(1,), (1,), (4,)], "batch_id long")
    export = spark.createDataFrame([(2,)], "BatchID long")
    out = batches.reconcile_batches(manifest, {"n_main": main, "n_export": export})
    got = {r["batch_id"]: (r["attempts"], r["source_system"], r["n_main"], r["n_export"], r["verdict"])
           for r in out.collect()}
    assert got == {
        1: (2, "hr_main", 2, 0, "OK"),
        2: (1, "hr_export", 0, 1, "NOT_LANDED"),
        3: (1, "hr_main", 0, 0, "EMPTY"),
        4: (0, None, 1, 0, "ORPHAN"),
    }


def test_dedup_by_key_reports_removed_rows(spark):
    data = [("1", "A", 1.0), ("1", "A", 2.0), (None, None, 3.0), (None, None, 3.0), ("2", "B", None)]
    df = spark.createDataFrame(data, "employee_id string, employee_name string, salary double")
    out = dedup.dedup_by_key(df, ["employee_id", "employee_name"], count_as="n")
    assert dedup.rows_removed(out, "n") == 2
    rows = out.drop("n").collect()
    assert len(rows) == 3 and all(tuple(r) in set(data) for r in rows)
