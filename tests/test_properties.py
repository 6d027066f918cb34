"""Laws that hold for any choice of steps or partitioning, and plan shapes."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tablecare.operators import clean, dedup, enrich, outliers, profile, quality
from tablecare.plans import jobs, workflow
from tablecare.sources.parquet import read_table

RAW = (
    "employee_id string, employee_name string, department string, state string, "
    "salary string, age string, bonus string, updated_at timestamp, batch_id long"
)
T0 = dt.datetime(2026, 3, 1)
# Odd rows made up for the tests: padding, tabs, NULLs, repeated keys, dirty numbers.
ODD_ROWS = [
    (" 1 ", "Ann\t", " hr ", "california", "$85,000.00", "34 yrs", "1,000", T0, 1),
    ("1", "Ann", "HR", "CA", "85000", "34", "1000", T0 + dt.timedelta(days=1), 2),
    ("1", "Ann", "HR", "CA", "85000", "34", "1000", T0 + dt.timedelta(days=1), 2),
    (None, None, None, None, None, None, None, None, 1),
    ("E7", "X", "", "  ", "n/a", "unknown", "(500)", None, 3),
    ("3000000000", "Bob", "Sales", "ny", "1.2E+05", "150", "-100", T0, 3),
    ("0", "  ", "\t", "Texas", "85k", "30.7", "", T0, 4),
]


def raw_frame(spark):
    return spark.createDataFrame(ODD_ROWS, RAW)


EXPECTED_TYPES = {
    "employee_id": T.StringType(), "employee_name": T.StringType(),
    "department": T.StringType(), "state": T.StringType(), "salary": T.DoubleType(),
    "age": T.IntegerType(), "bonus": T.DoubleType(),
}


@settings(max_examples=8, deadline=None)
@given(st.fixed_dictionaries({name: st.booleans() for name in workflow.STEP_NAMES}))
def test_declared_types_and_row_laws_for_any_steps(spark, flags):
    steps = workflow.Steps(**flags)
    raw = raw_frame(spark)
    state_map, department_map = workflow.observed_maps(raw)
    out, counts = workflow.apply(
        raw, steps, state_map, department_map, "hr_main", "batch-test", T0
    )
    types = {f.name: f.dataType for f in out.schema.fields}
    for name, dtype in EXPECTED_TYPES.items():
        assert types[name] == dtype
    rows = out.collect()
    if not steps.dedup and not steps.remove_outliers:
        assert len(rows) == len(ODD_ROWS)
    if steps.dedup:
        keys = [(r["employee_id"], r["employee_name"]) for r in rows]
        assert len(keys) == len(set(keys))
    recon = counts.reconciliation()
    assert recon[-1][2] == len(ODD_ROWS) and recon[-1][3] == len(rows)
    assert all(step in ("remove_outliers", "dedup") or removed == 0
               for _, step, _, _, removed in recon[:-1])


@settings(max_examples=6, deadline=None)
@given(st.integers(1, 9), st.integers(1, 9))
def test_results_do_not_depend_on_partitioning(spark, a, b):
    rows = clean.prepare(raw_frame(spark), keep=("updated_at",))
    keys = ["employee_id", "employee_name"]
    first = dedup.dedup_latest(rows.repartition(a), keys, "updated_at").collect()
    second = dedup.dedup_latest(rows.repartition(b), keys, "updated_at").collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    qa = outliers.exact_quartiles(rows.repartition(a), ["salary", "age", "bonus"])
    qb = outliers.exact_quartiles(rows.repartition(b), ["salary", "age", "bonus"])
    assert qa == qb


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_job_plans(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    skip = {"stream_clean_rows", "stream_dq_counts", "stream_latest_per_employee",
            "upsert_latest_by_batch"}
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__ and n not in skip]
    for name in names:
        plan = physical(getattr(jobs, name)(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_row_wise_steps_do_not_shuffle(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "staff_raw")
    rows = enrich.enrich(quality.apply_rules(clean.prepare(raw)))
    plan = physical(rows)
    assert "Exchange" not in plan
    assert "*(" in plan


def test_null_profile_is_one_scan(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "staff_raw")
    plan = physical(profile.nulls(profile.record_text(raw)))
    assert plan.count("FileScan") == 1


def test_scan_reads_only_needed_columns(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "staff_raw")
    plan = physical(profile.numeric_dirt(profile.record_text(raw)))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "remarks" not in read_schema and "salary" in read_schema


def test_curate_on_a_clean_table_skips_conditional_steps(spark, scratch):
    # A tidy made-up table: no NULLs, plain numbers, upper-case codes, no repeats.
    rows = [(str(i), f"Person {i}", "SALES", "CA", str(50000 + i), str(20 + i % 40), "100",
             T0 + dt.timedelta(hours=i), 1) for i in range(1, 41)]
    raw = spark.createDataFrame(rows, RAW)
    result = workflow.curate(raw, os.path.join(scratch, "clean"), "hr_main", "b-1", T0)
    s = result.steps
    assert not (s.trim_nulls or s.clean_numerics or s.standardize_cats or s.dedup or s.remove_outliers)
    assert s.snake_case and s.detect_outliers and s.dq_rules and s.data_enrichment and s.audit
    out = result.output.collect()
    assert len(out) == 40 == result.write.rows_read_back
    assert {r["dq_status"] for r in out} == {"PASS"}
    assert sorted(r["salary"] for r in out) == [50000.0 + i for i in range(1, 41)]
    assert dict(result.dq_summary) == {"PASS": 40}


def test_curate_with_outlier_removal_opted_in(spark, scratch):
    raw = raw_frame(spark)
    rec = workflow.recommend(raw)
    steps = workflow.with_steps(rec.steps, remove_outliers=True)
    result = workflow.curate(raw, os.path.join(scratch, "no-outliers"), "hr_main", "b-2", T0, steps=steps)
    out = result.output.collect()
    assert not any(r["outlier_salary"] or r["outlier_age"] or r["outlier_bonus"] for r in out)
    steps_run = [r[1] for r in result.counts.reconciliation()]
    assert "remove_outliers" in steps_run and steps_run[-1] == "total"
