"""Jobs over the landing tables: exact results against DuckDB SQL, and laws for
jobs whose result is not fully determined."""

import datetime as dt
import math
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows
from tablecare.operators import batches as batches_ops
from tablecare.operators import clean, dedup
from tablecare.plans import jobs, jobs_sql, upsert, workflow
from tablecare.session import output_root
from tablecare.sources.parquet import read_table, write_parquet
from tablecare.spec import EMPLOYEE
from tablecare.streaming import employees

KEYS = ["employee_id", "employee_name"]
WITH_SQL = sorted(
    n.lower() for n in dir(jobs_sql) if n.isupper() and not n.startswith("_") and hasattr(jobs, n.lower())
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def exact_rank_bounds(values, p, err=0.05):
    n = len(values)
    return math.floor((p - err) * n), math.ceil((p + err) * n)


def test_iqr_fences_rank_condition(spark, tables):
    got = {r["column_name"]: r for r in jobs.iqr_fences(spark, tables).collect()}
    _, rows = duckdb_rows(tables, f"SELECT salary, age, bonus FROM ({jobs_sql.PREPARE_ROWS})")
    for i, c in enumerate(["salary", "age", "bonus"]):
        values = sorted(float(r[i]) for r in rows if r[i] is not None)
        r = got[c]
        assert r["n_values"] == len(values)
        for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            lo, hi = exact_rank_bounds(values, p)
            first = values.index(q) + 1
            last = len(values) - values[::-1].index(q)
            assert first <= hi and last >= lo, (c, p, q)
        assert r["lower_fence"] == pytest.approx(r["q1"] - 1.5 * (r["q3"] - r["q1"]))
        assert r["upper_fence"] == pytest.approx(r["q3"] + 1.5 * (r["q3"] - r["q1"]))


def test_department_iqr_fences_rank_condition_and_counts(spark, tables):
    got = jobs.department_iqr_fences(spark, tables).collect()
    _, rows = duckdb_rows(
        tables, f"SELECT department, salary, age, bonus FROM ({jobs_sql.STANDARDIZE_CATEGORICALS})"
    )
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r[1:])
    assert {(r["department"], r["column_name"]) for r in got} == {
        (g, c) for g in by_group for c in ("salary", "age", "bonus")
    }
    for r in got:
        i = ("salary", "age", "bonus").index(r["column_name"])
        values = sorted(float(v[i]) for v in by_group[r["department"]] if v[i] is not None)
        assert r["n_values"] == len(values)
        if not values:
            assert r["q1"] is None and r["n_low"] == r["n_high"] == 0
            continue
        for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            lo, hi = exact_rank_bounds(values, p)
            first = values.index(q) + 1
            last = len(values) - values[::-1].index(q)
            assert first <= hi and last >= lo, (r["department"], r["column_name"], p, q)
        assert r["lower_fence"] == pytest.approx(r["q1"] - 1.5 * (r["q3"] - r["q1"]))
        assert r["upper_fence"] == pytest.approx(r["q3"] + 1.5 * (r["q3"] - r["q1"]))
        assert r["n_low"] == sum(v < r["lower_fence"] for v in values)
        assert r["n_high"] == sum(v > r["upper_fence"] for v in values)


def test_flags_follow_fences(spark, tables):
    fences = {r["column_name"]: r for r in jobs.iqr_fences(spark, tables).collect()}
    flagged = jobs.flag_outliers(spark, tables)
    for c in ["salary", "age", "bonus"]:
        f = fences[c]
        inside = F.col(c).between(f["lower_fence"], f["upper_fence"])
        wrong = flagged.where(
            (F.col(c).isNull() & F.col(f"outlier_{c}").isNotNull())
            | (inside & F.col(f"outlier_{c}"))
            | (~inside & ~F.col(f"outlier_{c}"))
        ).count()
        assert wrong == 0
    kept = jobs.remove_outliers(spark, tables)
    assert kept.where("outlier_salary OR outlier_age OR outlier_bonus").count() == 0
    counts = {r["column_name"]: r for r in jobs.outlier_counts(spark, tables).collect()}
    total_flags = flagged.agg(*[F.count_if(F.col(f"outlier_{c}")).alias(c) for c in counts]).first()
    for c, r in counts.items():
        assert r["n_low"] + r["n_high"] == total_flags[c]


def test_dedup_laws(spark, tables):
    prepared = jobs.prepare_rows(spark, tables)
    n_keys = prepared.select(*KEYS).distinct().count()
    whole = {tuple(r) for r in prepared.collect()}
    for out in (jobs.dedup_by_key(spark, tables), jobs.dedup_latest(spark, tables)):
        rows = out.collect()
        assert len(rows) == n_keys
        assert len({(r[0], r[1]) for r in rows}) == n_keys
        assert all(tuple(r) in whole for r in rows)
    latest = prepared.groupBy(*KEYS).agg(F.max("updated_at").alias("m"))
    got = jobs.dedup_latest(spark, tables)
    mismatched = got.join(
        latest, [got[k].eqNullSafe(latest[k]) for k in KEYS]
    ).where(~got["updated_at"].eqNullSafe(latest["m"])).count()
    assert mismatched == 0


def test_apply_steps_laws(spark, tables):
    out = jobs.apply_steps(spark, tables)
    assert out.columns == list(workflow.OUTPUT_COLUMNS)
    rows = out.collect()
    _, keys = duckdb_rows(tables, f"SELECT DISTINCT employee_id, employee_name FROM ({jobs_sql.PREPARE_ROWS})")
    assert len(rows) == len(keys) == len({(r[0], r[1]) for r in rows})
    assert len({r["ingestion_ts"] for r in rows}) == 1
    assert {r["etl_version"] for r in rows} == {"2.0"}
    assert {r["source_system"] for r in rows} == {"hr_main"}
    exact = {
        (r[0], r[1], r[2], r[3], r[4], r[5], r[6])
        for r in duckdb_rows(tables, f"SELECT employee_id, employee_name, department, state, salary, age, bonus FROM ({jobs_sql.STANDARDIZE_CATEGORICALS})")[1]
    }
    assert all(tuple(r[:7]) in exact for r in rows)


def test_audit_columns(spark, tables):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    out = jobs.audit_columns(spark, tables)
    stamps = out.select("source_system", "batch_id", "ingestion_ts", "etl_version").distinct().collect()
    assert len(stamps) == 1
    assert stamps[0]["source_system"] == "hr_main" and stamps[0]["etl_version"] == "2.0"
    assert stamps[0]["ingestion_ts"] >= before
    later = jobs.audit_columns(spark, tables).select("batch_id").first()[0]
    assert later != stamps[0]["batch_id"]


def test_approx_cardinality_within_error(spark, tables):
    approx = {r["column_name"]: r for r in jobs.approx_cardinality(spark, tables).collect()}
    for c in EMPLOYEE.record_names:
        _, rows = duckdb_rows(tables, f"SELECT count(DISTINCT {c}), count(*) FROM staff_raw")
        exact, n = rows[0]
        assert approx[c]["n_rows"] == n
        assert abs(approx[c]["n_distinct_approx"] - exact) <= 0.15 * exact


def test_curate_table_writes_and_verifies(spark, tables):
    out = jobs.curate_table(spark, tables)
    assert out.columns == list(workflow.OUTPUT_COLUMNS)
    applied = jobs.apply_steps(spark, tables)
    cols = [c for c in workflow.OUTPUT_COLUMNS
            if not c.startswith("outlier_") and c not in ("batch_id", "ingestion_ts")]
    assert sorted(map(tuple, out.select(*cols).collect()), key=repr) == sorted(
        map(tuple, applied.select(*cols).collect()), key=repr
    )


def test_curate_with_curated_maps(spark, tables):
    out = jobs.curate_with_curated_maps(spark, tables)
    assert out.columns == list(workflow.OUTPUT_COLUMNS)
    rows = {(r["employee_id"], r["employee_name"]): r for r in out.collect()}
    n_keys = jobs.prepare_rows(spark, tables).select(*KEYS).distinct().count()
    assert len(rows) == n_keys
    # Keys whose newest version is one distinct recoded row: the job must carry its
    # curated department and state and its numbers.
    _, expected = duckdb_rows(tables, f"""
        WITH r AS (SELECT DISTINCT * FROM ({jobs_sql.RECODE_WITH_VALUE_MAPS})),
        t AS (SELECT *, count(*) OVER (PARTITION BY employee_id, employee_name, updated_at) AS n_at,
                     max(updated_at) OVER (PARTITION BY employee_id, employee_name) AS newest
              FROM r)
        SELECT employee_id, employee_name, department, state, salary, age, bonus
        FROM t WHERE updated_at = newest AND n_at = 1""")
    assert expected
    for key0, key1, department, state, salary, age, bonus in expected:
        got = rows[(key0, key1)]
        assert (got["department"], got["state"]) == (department, state)
        assert (got["salary"], got["age"], got["bonus"]) == (salary, age, bonus)


def test_curate_two_sources(spark, tables):
    out = jobs.curate_two_sources(spark, tables)
    assert out.columns == list(workflow.OUTPUT_COLUMNS) + ["source"]
    union = jobs.union_sources(spark, tables)
    n_keys = union.select(*KEYS).distinct().count()
    rows = out.collect()
    assert len(rows) == n_keys == len({(r[0], r[1]) for r in rows})
    assert {r["source"] for r in rows} <= {"hr_main", "hr_export"}
    # Keys whose versions all have times of their own: the newest one survives.
    _, expected = duckdb_rows(tables, f"""
        SELECT employee_id, employee_name,
               arg_max(struct_pack(source := source, salary := salary, age := age, bonus := bonus), updated_at)
        FROM ({jobs_sql.UNION_SOURCES}) GROUP BY 1, 2
        HAVING count(*) = count(updated_at) AND count(DISTINCT updated_at) = count(*)""")
    assert len(expected) > 100 and len({top["source"] for _, _, top in expected}) == 2
    survivors = {(r["employee_id"], r["employee_name"]): r for r in rows}
    for employee, name, top in expected:
        got = survivors[(employee, name)]
        assert {c: got[c] for c in top} == top


def test_upsert_equals_latest_of_landed_rows_and_restarts(spark, tables, scratch):
    raw = read_table(spark, tables, "staff_raw")
    rows = clean.prepare(raw, EMPLOYEE, keep=("updated_at", "batch_id"))
    manifest = read_table(spark, tables, "raw_batches")
    root = os.path.join(scratch, "keyed")
    first = upsert.merge_landed_batches(rows, manifest, root, KEYS)
    _, expected = duckdb_rows(tables, f"""
        WITH l AS (SELECT DISTINCT batch_id FROM raw_batches WHERE status = 'LANDED')
        SELECT employee_id, employee_name, max(updated_at) FROM ({jobs_sql._prepared(', batch_id')})
        WHERE batch_id IN (SELECT batch_id FROM l) GROUP BY 1, 2""")
    got = {(r[0], r[1]): r["updated_at"] for r in first.table.collect()}
    norm = lambda t: None if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert got == {(r[0], r[1]): norm(r[2]) for r in expected}
    again = upsert.merge_landed_batches(rows, manifest, root, KEYS)
    assert again.merged == [] and sorted(again.already_merged) == sorted(first.merged)
    assert sorted(map(tuple, again.table.collect()), key=repr) == sorted(
        map(tuple, first.table.collect()), key=repr
    )
    _, unlanded = duckdb_rows(tables, """
        SELECT count(*) FROM staff_raw WHERE batch_id NOT IN
        (SELECT batch_id FROM raw_batches WHERE status = 'LANDED')""")
    assert first.unlanded_rows == unlanded[0][0]


def test_stream_latest_matches_batch(spark, tables):
    streamed = jobs.stream_latest_per_employee(spark, tables)
    keys = {(r[0], r[1]): r["updated_at"] for r in streamed.collect()}
    batch = {(r[0], r[1]): r["updated_at"] for r in jobs.dedup_latest(spark, tables).collect()}
    assert keys == batch


def test_streaming_restart_loses_and_repeats_nothing(spark, tables, scratch):
    raw = read_table(spark, tables, "staff_raw")
    landing = os.path.join(scratch, "landing")
    parts = raw.randomSplit([0.5, 0.5], seed=5)
    parts[0].write.parquet(os.path.join(landing, "a"))
    paths = employees.StreamPaths(
        os.path.join(landing, "*"), os.path.join(scratch, "clean"), os.path.join(scratch, "ckpt")
    )
    counts_paths = employees.StreamPaths(
        os.path.join(landing, "*"), os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt2")
    )
    first = employees.clean_rows(spark, paths, raw.schema).count()
    employees.dq_counts(spark, counts_paths, raw.schema).collect()
    parts[1].write.parquet(os.path.join(landing, "b"))
    total = employees.clean_rows(spark, paths, raw.schema).count()
    again = employees.clean_rows(spark, paths, raw.schema).count()
    counts = dict(map(tuple, employees.dq_counts(spark, counts_paths, raw.schema).collect()))
    n = raw.count()
    assert first == parts[0].count() and total == again == n
    assert sum(counts.values()) == n


def test_newest_versions_survive_a_restart_of_the_stream(spark, tables, scratch):
    raw = read_table(spark, tables, "staff_raw").limit(1000)
    landing = os.path.join(scratch, "versions")
    paths = employees.StreamPaths(
        os.path.join(landing, "*"), os.path.join(scratch, "newest"), os.path.join(scratch, "newest-progress")
    )
    for i, part in enumerate(raw.randomSplit([0.6, 0.4], seed=3)):
        part.write.parquet(os.path.join(landing, f"l{i}"))
        seen = spark.read.schema(raw.schema).parquet(os.path.join(landing, "*"))
        want = dedup.dedup_latest(clean.prepare(seen, EMPLOYEE, keep=("updated_at",)), KEYS, "updated_at")
        want = {(r[0], r[1]): r["updated_at"] for r in want.collect()}
        for _ in range(2):  # the second run finds nothing new
            got = employees.latest_per_key(spark, paths, raw.schema).collect()
            assert len(got) == len(want) and {(r[0], r[1]): r["updated_at"] for r in got} == want


def test_stream_backlog_in_small_batches_keeps_state(spark, tables, scratch):
    raw = read_table(spark, tables, "staff_raw")
    landing = os.path.join(scratch, "backlog")
    for i, part in enumerate(raw.randomSplit([0.3, 0.3, 0.4], seed=11)):
        part.write.parquet(os.path.join(landing, f"l{i}"))
    counts_paths = employees.StreamPaths(
        os.path.join(landing, "*"), os.path.join(scratch, "bcounts"),
        os.path.join(scratch, "bckpt"), max_files_per_trigger=1,
    )
    latest_paths = employees.StreamPaths(
        os.path.join(landing, "*"), os.path.join(scratch, "blatest"),
        os.path.join(scratch, "bckpt2"), max_files_per_trigger=1,
    )
    streamed = dict(map(tuple, employees.dq_counts(spark, counts_paths, raw.schema).collect()))
    batch = dict(map(tuple, jobs.dq_summary(spark, tables).collect()))
    assert streamed == batch
    latest = employees.latest_per_key(spark, latest_paths, raw.schema)
    got = {(r[0], r[1]): r["updated_at"] for r in latest.collect()}
    want = {(r[0], r[1]): r["updated_at"] for r in jobs.dedup_latest(spark, tables).collect()}
    assert got == want


def test_partitioned_write_round_trips_awkward_values(spark, scratch):
    data = [(1, "a/b", "x y"), (2, "Ünïcode dept", None), (3, None, "CA"), (4, "100%", "N/A"),
            (5, "2024", "=")]
    df = spark.createDataFrame(data * 3, "i int, department string, state string")
    out = os.path.join(scratch, "parts")
    result = write_parquet(df, out, ["state", "department"], max_records_per_file=2)
    assert result.rows_written == result.rows_read_back == 15
    back = spark.read.schema(df.schema).parquet(out).select("i", "department", "state")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(data * 3, key=repr)


def test_failed_write_raises(spark, scratch):
    blocker = os.path.join(scratch, "file")
    with open(blocker, "w") as fh:
        fh.write("x")
    with pytest.raises(Exception):
        write_parquet(spark.range(3), os.path.join(blocker, "below"))


def test_snake_case_collision_fails_the_job(spark):
    df = spark.createDataFrame([(1, 2)], "EmployeeID int, employee_id int")
    with pytest.raises(ValueError):
        workflow.typed_rows(df, workflow.Steps())


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([("1",)], "employee_id string")
    with pytest.raises(ValueError):
        clean.prepare(df)
    with pytest.raises(ValueError):
        clean.conform(df)


def test_jobs_read_tables_stored_as_folders(spark, tables, scratch):
    raw = read_table(spark, tables, "staff_raw").limit(500)
    raw.repartition(3).write.parquet(os.path.join(scratch, "staff_raw.parquet"))
    cleaned = jobs.stream_clean_rows(spark, scratch)
    assert cleaned.count() == 500
    counts = dict(map(tuple, jobs.stream_dq_counts(spark, scratch).collect()))
    assert counts == dict(map(tuple, jobs.dq_summary(spark, scratch).collect()))


def test_outputs_stay_in_place_across_sessions(spark):
    first, root = spark.sparkContext.getCheckpointDir(), output_root(spark)
    spark.sparkContext.setCheckpointDir(os.path.dirname(first.removeprefix("file:")))
    assert spark.sparkContext.getCheckpointDir() != first
    assert output_root(spark) == root


def test_partitioned_write_of_an_empty_table(spark, scratch):
    df = spark.createDataFrame([], "i int, department string")
    assert write_parquet(df, os.path.join(scratch, "none"), ["department"]).rows_read_back == 0


def test_late_rows_when_the_driver_is_in_another_time_zone(spark, monkeypatch):
    # Invented landings on both sides of the hour that New York repeats in autumn.
    batches = spark.sql("""SELECT * FROM VALUES
        (1L, 'LANDED', TIMESTAMP '2025-11-02 05:30:00'), (2L, 'LANDED', TIMESTAMP '2025-11-02 06:10:00')
        AS t(batch_id, status, landed_at)""")
    rows = spark.sql("""SELECT * FROM VALUES
        ('a', TIMESTAMP '2025-10-02 00:00:00', 1L), ('a', TIMESTAMP '2025-10-01 00:00:00', 2L)
        AS t(k, updated_at, batch_id)""")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        landed = batches_ops.landing_times(batches)
        late = batches_ops.late_rows(batches_ops.with_landing_time(rows, landed), ["k"])
        assert [r["batch_id"] for r in late.select("batch_id").collect()] == [2]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_batch_that_lands_again_is_merged_again(spark, scratch):
    rows = spark.sql("SELECT 'a' AS k, TIMESTAMP '2025-01-01' AS updated_at, 1L AS batch_id")
    newer = spark.sql("SELECT 'a' AS k, TIMESTAMP '2025-01-05' AS updated_at, 1L AS batch_id")
    manifest = "SELECT 1L AS batch_id, 'LANDED' AS status, TIMESTAMP '{}' AS landed_at"
    root = os.path.join(scratch, "again")
    upsert.merge_landed_batches(rows, spark.sql(manifest.format("2025-01-02")), root, ["k"])
    again = upsert.merge_landed_batches(newer, spark.sql(manifest.format("2025-01-06")), root, ["k"])
    assert again.merged == [1]
    assert [r["updated_at"].day for r in again.table.collect()] == [5]


def test_merging_many_batches_takes_no_more_spark_jobs_than_merging_few(spark, scratch):
    def merge(n):
        rows = spark.sql(f"SELECT string(id % 7) AS k, TIMESTAMP '2025-01-01' + make_dt_interval(id) AS updated_at, id % {n} AS batch_id FROM range(200)")
        manifest = spark.sql(f"SELECT id AS batch_id, 'LANDED' AS status, TIMESTAMP '2025-09-01' - make_dt_interval(id) AS landed_at FROM range({n})")
        spark.sparkContext.setJobGroup(f"merge-{n}", "merge")
        result = upsert.merge_landed_batches(rows, manifest, os.path.join(scratch, str(n)), ["k"])
        jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"merge-{n}"))
        spark.sparkContext.setJobGroup("tests", "tests")
        assert result.merged == list(range(n))[::-1]
        assert {r["k"]: r["updated_at"].timetuple().tm_yday for r in result.table.collect()} == {str(i % 7): i + 1 for i in range(193, 200)}
        return jobs_run

    assert 0 < merge(25) <= merge(5) + 2


def test_newest_version_of_each_key_survives_with_its_derived_columns(spark, tables):
    _, expected = duckdb_rows(tables, f"""
        SELECT employee_id, employee_name, arg_max(struct_pack(s := salary, b := bonus, a := age), updated_at)
        FROM ({jobs_sql._prepared()}) GROUP BY 1, 2
        HAVING count(*) = count(updated_at) AND count(DISTINCT updated_at) = count(*)""")
    got = {(r["employee_id"], r["employee_name"]): r for r in jobs.apply_steps(spark, tables).collect()}
    assert len(expected) > 100
    for employee, name, top in expected:
        row = got[(employee, name)]
        assert (row["salary"], row["bonus"], row["age"]) == (top["s"], top["b"], top["a"])
        assert row["dq_age_ok"] == (top["a"] is None or 18 <= top["a"] <= 70)
        assert row["dq_salary_ok"] == (top["s"] is None or 1000 <= top["s"] <= 500000)


def test_landing_drift_stays_within_its_error(spark, tables):
    """Against exact shares of values, batch by batch."""
    _, rows = duckdb_rows(tables, f"""
        WITH l AS (SELECT batch_id, max(landed_at) AS landed_at FROM raw_batches WHERE status = 'LANDED' GROUP BY 1)
        SELECT batch_id, landed_at, salary, age, bonus FROM ({jobs_sql._prepared(', batch_id')}) JOIN l USING (batch_id)""")
    got = {(r["batch_id"], r["column_name"]): r for r in jobs.landing_drift(spark, tables).collect()}
    order = sorted({(r[1], r[0]) for r in rows})
    assert len(got) == 3 * len(order)

    def middling(value, values):
        return np.mean(values < value) <= 0.52 and np.mean(values > value) <= 0.52

    for i, column in enumerate(("salary", "age", "bonus"), 2):
        earlier = np.zeros(0)
        for landed, batch in order:
            own = np.array([r[i] for r in rows if r[0] == batch and r[i] is not None], float)
            r = got[(batch, column)]
            assert (r["n_values"], r["n_earlier"]) == (len(own), len(earlier))
            if len(own) and len(earlier):
                at = np.concatenate([own, earlier])
                shares = [np.searchsorted(np.sort(x), at, "right") / len(x) for x in (own, earlier)]
                assert abs(r["distance"] - np.abs(shares[0] - shares[1]).max()) <= 0.02
                assert middling(r["median"], own) and middling(r["earlier_median"], earlier)
            else:
                assert r["distance"] is None
            earlier = np.concatenate([earlier, own])


def test_withdrawn_batches_stay_out_until_they_land_again(spark, scratch):
    # Made-up versions of two keys in three batches.
    rows = spark.sql("""SELECT * FROM VALUES ('a', 1, TIMESTAMP '2025-01-01', 1L), ('a', 2, TIMESTAMP '2025-01-02', 2L),
        ('b', 3, TIMESTAMP '2025-01-02', 2L), ('c', 4, TIMESTAMP '2025-01-01', 3L) AS t(k, v, updated_at, batch_id)""")
    landed = "SELECT id AS batch_id, 'LANDED' AS status, TIMESTAMP '2025-02-0{}' AS landed_at FROM range({}, {})"
    root = os.path.join(scratch, "withdrawn")
    table = lambda r: {x["k"]: x["v"] for x in r.table.collect()}
    assert table(upsert.merge_landed_batches(rows, spark.sql(landed.format(1, 1, 3)), root, ["k"])) == {"a": 2, "b": 3}
    for _ in range(2):  # a rerun says the same
        changes = upsert.withdraw_batches(spark, root, rows.schema, ["k"], [2])
        assert {(r["k"], r["change"], r["v"]) for r in changes.collect()} == {("a", "restore", 1), ("b", "delete", None)}
        corrected = spark.read.parquet(os.path.join(root, "corrected"))
        assert {(r["k"], r["v"]) for r in corrected.collect()} == {("a", 1)}
    assert table(upsert.merge_landed_batches(rows, spark.sql(landed.format(1, 1, 4)), root, ["k"])) == {"a": 1, "c": 4}
    assert table(upsert.merge_landed_batches(rows, spark.sql(landed.format(5, 2, 3)), root, ["k"])) == {"a": 2, "b": 3, "c": 4}
    assert upsert.withdraw_batches(spark, os.path.join(scratch, "none"), rows.schema, ["k"], [1]).collect() == []


def test_rows_wait_for_their_confirmation_across_restarts(spark, tables, scratch):
    raw, manifest = (read_table(spark, tables, t) for t in ("staff_raw", "raw_batches"))
    landing, attempts = os.path.join(scratch, "rows"), os.path.join(scratch, "attempts")
    paths = employees.StreamPaths(os.path.join(landing, "*"), os.path.join(scratch, "published"), os.path.join(scratch, "progress"))
    rows, tries = raw.randomSplit([0.5, 0.5], seed=2), manifest.randomSplit([0.5, 0.5], seed=2)
    seen = None
    for step, (new_rows, new_tries) in enumerate([(rows[0], tries[0]), (None, tries[1]), (rows[1], manifest), (None, None)]):
        for new, folder in ((new_rows, landing), (new_tries, attempts)):
            if new is not None:
                new.write.parquet(os.path.join(folder, f"l{step}"))
        out, waiting = employees.confirmed_rows(spark, paths, raw.schema, os.path.join(attempts, "*"), manifest.schema)
        confirmed = spark.read.parquet(os.path.join(attempts, "*")).where("status = 'LANDED'").select("batch_id").distinct()
        arrived = spark.read.parquet(os.path.join(landing, "*"))
        assert out.count() == arrived.join(confirmed, "batch_id", "left_semi").count()
        assert waiting == arrived.join(confirmed, "batch_id", "left_anti").count()
    assert_same_rows(out, tables, jobs_sql.STREAM_CONFIRMED_ROWS)
