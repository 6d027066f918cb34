"""Jobs over the HR landing tables.

Every function takes a ``SparkSession`` and the folder holding the landing tables
(``staff_raw``, ``staff_export``, ``raw_batches``, ``value_maps`` as
``<name>.parquet``) and returns a DataFrame.  Jobs that write files put them under
``tablecare.session.output_root(spark)``, one folder per job, overwritten on each run.

Tables used:

* ``staff_raw``: raw employee records from the main HR system, all text.
* ``staff_export``: the second HR system's export, CamelCase columns.
* ``raw_batches``: the landing manifest, one row per landing attempt.
* ``value_maps``: curated spelling maps for states and departments.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablecare.operators import (
    batches,
    categories,
    clean,
    dedup,
    enrich,
    outliers,
    profile,
    quality,
)
from tablecare.plans import sources as two_sources
from tablecare.plans import people, upsert, workflow
from tablecare.session import output_root, run_stamp
from tablecare.sources.parquet import keep, read_back, read_table, write_parquet
from tablecare.spec import EMPLOYEE

log = logging.getLogger("tablecare")

MAIN_SOURCE = "hr_main"
NUMERIC = list(EMPLOYEE.numericals)
CATEGORICAL = list(EMPLOYEE.categoricals)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staff_raw")


def _prepared(spark: SparkSession, folder: str, keep=("updated_at",)) -> DataFrame:
    return clean.prepare(_raw(spark, folder), EMPLOYEE, keep=keep)


def _target(spark: SparkSession, job: str, folder: str) -> str:
    """The job's output folder for one input folder: reruns on the same input reuse
    (and overwrite) it, different inputs never share outputs or checkpoints."""
    tag = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"


# --- Cleaning and typing -----------------------------------------------------------


def prepare_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw employee rows with trimmed text and typed numbers, one row per input row."""
    return _prepared(spark, folder)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The seven record columns with their declared types, read strictly."""
    return clean.conform(_raw(spark, folder), EMPLOYEE)


def snake_case_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The export table with every column renamed to snake case."""
    return clean.snake_case_columns(read_table(spark, folder, "staff_export"))


def trim_blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with text trimmed of spaces and empty text turned into NULL."""
    return clean.trim_blank_to_null(_raw(spark, folder))


def strip_control_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed raw rows with control characters deleted from every text value."""
    return clean.strip_control_chars(clean.trim_blank_to_null(_raw(spark, folder)))


def clean_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with salary, age and bonus read from free-form text as numbers."""
    return clean.clean_numerics(_raw(spark, folder), NUMERIC)


# --- Categories --------------------------------------------------------------------


def derive_state_map(spark: SparkSession, folder: str) -> DataFrame:
    """A short state code for every observed raw state spelling."""
    return categories.derive_mapping(_raw(spark, folder), "state", categories.STATE_RULES)


def derive_department_map(spark: SparkSession, folder: str) -> DataFrame:
    """A standard department name for every observed raw department spelling."""
    return categories.derive_mapping(
        _raw(spark, folder), "department", categories.DEPARTMENT_RULES
    )


def recode_state(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with the state replaced by its derived code."""
    return categories.recode_by_rules(_raw(spark, folder), "state", categories.STATE_RULES, upper=True)


def recode_department(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with the department replaced by its derived standard name."""
    return categories.recode_by_rules(_raw(spark, folder), "department", categories.DEPARTMENT_RULES)


def upper_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with department and state trimmed and upper-cased."""
    return categories.upper_categoricals(_raw(spark, folder), CATEGORICAL)


def _standardized(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    state_map, department_map = workflow.observed_maps(raw)
    return workflow.standardize_prepared(clean.prepare(raw, EMPLOYEE), state_map, department_map)


def standardize_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows with department and state recoded through derived maps."""
    return _standardized(spark, folder)


def recode_with_value_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows with department and state standardised by the curated maps."""
    return categories.recode_with_curated(
        _prepared(spark, folder), read_table(spark, folder, "value_maps")
    )


def curated_map_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every normalised department and state spelling of both HR systems with its
    row count and curated standard value, NULL where ``value_maps`` lacks it."""
    export = clean.snake_case_columns(read_table(spark, folder, "staff_export"))
    values = _raw(spark, folder).select(*CATEGORICAL).unionByName(
        export.select(*[F.col(c).cast("string") for c in CATEGORICAL])
    )
    return categories.curated_coverage(
        values, read_table(spark, folder, "value_maps"), CATEGORICAL
    )


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct non-NULL raw department and state value."""
    return categories.distinct_values(_raw(spark, folder), CATEGORICAL)


# --- Enrichment --------------------------------------------------------------------


def total_compensation(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.add_total_compensation(_prepared(spark, folder))


def bonus_percentage(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.add_bonus_percentage(_prepared(spark, folder))


def age_group(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.add_age_group(_prepared(spark, folder))


def compensation_tier(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.add_compensation_tier(_prepared(spark, folder))


def audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows stamped with source system, a run batch id, one ingestion
    time for the whole run and the job version."""
    started, batch_id = run_stamp()
    return enrich.audit(_prepared(spark, folder), MAIN_SOURCE, batch_id, started)


def department_pay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and pay per standardised department."""
    rows = _standardized(spark, folder)
    key = F.struct("employee_id", "employee_name")
    return rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(key).alias("n_keys"),
        F.count("salary").alias("n_salary"),
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.avg(enrich.total(["salary", "bonus"])).alias("avg_total_compensation"),
    )


def compensation_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (age band, compensation tier)."""
    rows = enrich.add_compensation_tier(enrich.add_age_group(_prepared(spark, folder)))
    return rows.groupBy("age_group", "compensation_tier").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


# --- Quality rules -----------------------------------------------------------------


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return quality.apply_rules(_prepared(spark, folder))


def _one_rule(spark: SparkSession, folder: str, name: str) -> DataFrame:
    rule = next(r for r in quality.EMPLOYEE_RULES if r.name == name)
    return quality.add_flags(_prepared(spark, folder), [rule])


def dq_age_range(spark: SparkSession, folder: str) -> DataFrame:
    return _one_rule(spark, folder, "dq_age_ok")


def dq_salary_range(spark: SparkSession, folder: str) -> DataFrame:
    return _one_rule(spark, folder, "dq_salary_ok")


def dq_bonus_range(spark: SparkSession, folder: str) -> DataFrame:
    return _one_rule(spark, folder, "dq_bonus_ok")


def dq_positive_id(spark: SparkSession, folder: str) -> DataFrame:
    return _one_rule(spark, folder, "dq_employee_id_ok")


def dq_name_length(spark: SparkSession, folder: str) -> DataFrame:
    return _one_rule(spark, folder, "dq_name_ok")


def dq_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows with the five rule flags, overall status and score."""
    return _rules(spark, folder)


def _verdict_only(spark: SparkSession, folder: str, column: str, require: str = "any"):
    prepared = _prepared(spark, folder)
    names = [r.name for r in quality.EMPLOYEE_RULES]
    flagged = quality.add_flags(prepared)
    value = quality.status(names, require) if column == "dq_status" else quality.score(names)
    return flagged.select(*prepared.columns, value.alias(column))


def dq_status(spark: SparkSession, folder: str) -> DataFrame:
    return _verdict_only(spark, folder, "dq_status")


def dq_score(spark: SparkSession, folder: str) -> DataFrame:
    return _verdict_only(spark, folder, "dq_score")


def dq_status_require_all(spark: SparkSession, folder: str) -> DataFrame:
    return _verdict_only(spark, folder, "dq_status", require="all")


def dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many prepared rows pass and how many fail the quality rules."""
    return quality.summary(_rules(spark, folder))


def dq_failures_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: rows where its flag is true, false or NULL."""
    return quality.failures_by_rule(_rules(spark, folder))


def dq_failures_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Per standardised department: rows, failing rows and share, and rows failing
    each rule, to show data owners where the bad records come from."""
    return quality.failures_by_group(
        quality.apply_rules(_standardized(spark, folder)), "department"
    )


def rule_outcome_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per combination of the five rule outcomes, to see which rules fail
    together and which combinations end in FAIL."""
    return quality.rule_patterns(_rules(spark, folder))


def batch_quality(spark: SparkSession, folder: str) -> DataFrame:
    """PASS and FAIL rows per landed batch in landing order, to spot a landing that
    brought worse data than the ones before it."""
    rows = quality.apply_rules(_prepared(spark, folder, keep=("updated_at", "batch_id")))
    landed = batches.landing_times(read_table(spark, folder, "raw_batches"))
    return batches.quality_by_batch(rows, landed)


def quarantine_failed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write failing rows to a quarantine folder and the rest to a clean folder;
    return the quarantine folder read back."""
    rows = _rules(spark, folder)
    base = _target(spark, "quarantine_failed_rows", folder)
    result = quality.split_by_verdict(rows, f"{base}/clean", f"{base}/quarantine")
    return read_back(spark, result.quarantine.path, rows.schema)


# --- Outliers ----------------------------------------------------------------------


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles (relative error 0.05) and 1.5 IQR fences."""
    fences = outliers.approx_quartiles(_prepared(spark, folder), NUMERIC, 0.05)
    return outliers.fences_frame(spark, fences)


def iqr_fences_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and 1.5 IQR fences, independent of partitioning."""
    fences = outliers.exact_quartiles(_prepared(spark, folder), NUMERIC)
    return outliers.fences_frame(spark, fences)


def department_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles, 1.5 IQR fences and out-of-fence counts of salary, age
    and bonus within each standardised department, so pay is judged against the
    employee's own department rather than the whole company."""
    return outliers.group_fences(_standardized(spark, folder), "department", NUMERIC, 0.05)


def _flagged(spark: SparkSession, folder: str):
    rows = _prepared(spark, folder)
    fences = outliers.approx_quartiles(rows, NUMERIC, 0.05)
    return outliers.flag(rows, fences), fences


def flag_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return _flagged(spark, folder)[0]


def remove_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged rows without any outlier; rows whose flags are all NULL stay.  The number
    of removed rows is logged."""
    flagged, _ = _flagged(spark, folder)
    seen, left = Observation(), Observation()
    rows = flagged.observe(seen, F.count(F.lit(1)).alias("rows"))
    rows = outliers.remove(rows, [f"outlier_{c}" for c in NUMERIC])
    rows = keep(rows.observe(left, F.count(F.lit(1)).alias("rows")), "without-outliers")
    log.info("remove_outliers: %d rows removed", seen.get["rows"] - left.get["rows"])
    return rows


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    flagged, fences = _flagged(spark, folder)
    return outliers.counts(flagged, fences)


# --- Deduplication -----------------------------------------------------------------


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per employee key; the number of removed rows is logged."""
    rows = keep(dedup.dedup_by_key(_prepared(spark, folder), EMPLOYEE.keys, count_as="__rows"), "one-per-key")
    log.info("dedup_by_key: %d rows removed", dedup.rows_removed(rows, "__rows"))
    return rows.drop("__rows")


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_latest(_prepared(spark, folder), EMPLOYEE.keys, "updated_at")


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.repeated_keys(_prepared(spark, folder), EMPLOYEE.keys, "updated_at")


def removed_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that outlier removal and deduplication drop, with the reason.  The numbers
    of rows removed for each reason are logged."""
    rows = _prepared(spark, folder)
    fences = outliers.exact_quartiles(rows, NUMERIC)
    # The ids are written with the rows, so they stay the same when a stage repeats.
    rows = keep(outliers.flag(rows, fences).withColumn("row_id", F.monotonically_increasing_id()), "numbered-rows")
    inside = outliers.remove(rows, [f"outlier_{c}" for c in NUMERIC])
    order = ["updated_at", *CATEGORICAL, *NUMERIC, "row_id"]
    survivors = dedup.dedup_latest(inside.select(*EMPLOYEE.keys, *order), EMPLOYEE.keys, "updated_at")
    removed = rows.join(survivors.select("row_id"), "row_id", "left_anti")
    outlying = F.coalesce(F.greatest(*[f"outlier_{c}" for c in NUMERIC]), F.lit(False))
    reason = F.when(outlying, "outlier").otherwise("duplicate").alias("reason")
    removed = keep(removed.select(*EMPLOYEE.keys, *CATEGORICAL, *NUMERIC, "updated_at", reason), "removed-rows")
    for r in removed.groupBy("reason").count().collect():
        log.info("removed_rows_audit: %d rows removed as %s", r["count"], r["reason"])
    return removed


# --- Profiling ---------------------------------------------------------------------


def _record(spark: SparkSession, folder: str) -> DataFrame:
    return profile.record_text(_raw(spark, folder), EMPLOYEE)


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profile.shape(_record(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return profile.nulls(_record(spark, folder))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicates(_record(spark, folder))


def profile_numeric_dirt(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_dirt(_record(spark, folder), NUMERIC)


def profile_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_values(_record(spark, folder), CATEGORICAL, 10)


def profile_variations(spark: SparkSession, folder: str) -> DataFrame:
    return profile.variations(profile.top_values(_record(spark, folder), CATEGORICAL, 10))


def profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.cardinality(_record(spark, folder), CATEGORICAL)


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_cardinality(_record(spark, folder))


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """All profile facts of the raw table as ``(column_name, metric, value)``."""
    return workflow.profile_report(_raw(spark, folder), EMPLOYEE)


# --- Workflow ----------------------------------------------------------------------


def recommend_steps(spark: SparkSession, folder: str) -> DataFrame:
    """``(step, enabled)`` for the ten cleaning steps, decided from the whole table."""
    return workflow.recommend(_raw(spark, folder), EMPLOYEE).steps.frame(spark)


def _apply_all(spark: SparkSession, folder: str):
    raw = _raw(spark, folder)
    started, batch_id = run_stamp()
    state_map, department_map = workflow.observed_maps(raw)
    return workflow.apply(
        raw, workflow.Steps(), state_map, department_map, MAIN_SOURCE, batch_id, started
    )


def apply_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Every step except outlier removal: the 25-column clean table, one row per key."""
    return _apply_all(spark, folder)[0]


def row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in and out of each step of one cleaning run, counted while it writes."""
    result, counts = _apply_all(spark, folder)
    write_parquet(result, _target(spark, "row_reconciliation", folder))
    return counts.frame(spark)


def curate_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job: profile, clean, write, verify; the written rows read back."""
    started, batch_id = run_stamp()
    result = workflow.curate(
        _raw(spark, folder), _target(spark, "curate_table", folder), MAIN_SOURCE, batch_id, started
    )
    return result.output


def curate_with_curated_maps(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job with department and state standardised through the curated
    ``value_maps`` table instead of maps derived from the data; read back."""
    started, batch_id = run_stamp()
    result = workflow.curate(
        _raw(spark, folder), _target(spark, "curate_with_curated_maps", folder),
        MAIN_SOURCE, batch_id, started,
        value_maps=read_table(spark, folder, "value_maps"),
    )
    return result.output


def write_silver_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows written as Snappy Parquet, verified, and read back."""
    rows = _prepared(spark, folder)
    result = write_parquet(rows, _target(spark, "write_silver_parquet", folder))
    return read_back(spark, result.path, rows.schema)


def _partitioned_input(spark: SparkSession, folder: str) -> DataFrame:
    rows = _standardized(spark, folder)
    return rows.withColumns(
        {c: F.when(F.col(c) != F.lit(""), F.col(c)) for c in CATEGORICAL}
    )


def write_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised rows written with one sub-folder per department, read back."""
    rows = _partitioned_input(spark, folder)
    result = write_parquet(rows, _target(spark, "write_by_department", folder), ["department"])
    return read_back(spark, result.path, rows.schema)


def write_by_state_department(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised rows written by state, then department, read back."""
    rows = _partitioned_input(spark, folder)
    result = write_parquet(
        rows, _target(spark, "write_by_state_department", folder), ["state", "department"]
    )
    return read_back(spark, result.path, rows.schema)


# --- Two sources, batches ----------------------------------------------------------


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Both HR sources in one snake-cased, typed schema, tagged by source."""
    return two_sources.union(
        _raw(spark, folder), read_table(spark, folder, "staff_export")
    )


def curate_two_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Both sources cleaned into one deduplicated table, written and read back."""
    started, batch_id = run_stamp()
    result = two_sources.curate(
        _raw(spark, folder),
        read_table(spark, folder, "staff_export"),
        _target(spark, "curate_two_sources", folder),
        MAIN_SOURCE,
        batch_id,
        started,
    )
    return result.output


def export_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Employees in both HR systems whose newest versions disagree on department,
    state or salary."""
    return two_sources.conflicts(_raw(spark, folder), read_table(spark, folder, "staff_export"))


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The landing manifest against the rows each batch delivered to both tables."""
    return batches.reconcile_batches(
        read_table(spark, folder, "raw_batches"),
        {
            "n_main": _raw(spark, folder).select("batch_id"),
            "n_export": read_table(spark, folder, "staff_export").select("BatchID"),
        },
    )


def late_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Versions that landed after a newer version of the same key had landed."""
    rows = _prepared(spark, folder, keep=("updated_at", "batch_id"))
    landed = batches.landing_times(read_table(spark, folder, "raw_batches"))
    return batches.late_rows(batches.with_landing_time(rows, landed), EMPLOYEE.keys)


def upsert_latest_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Landed batches merged one at a time, in landing order, into a keyed table."""
    result = upsert.merge_landed_batches(
        _prepared(spark, folder, keep=("updated_at", "batch_id")),
        read_table(spark, folder, "raw_batches"),
        _target(spark, "upsert_latest_by_batch", folder),
        EMPLOYEE.keys,
    )
    log.info("upsert_latest_by_batch: %d rows of batches that never landed", result.unlanded_rows)
    return result.table


def withdraw_batches(spark: SparkSession, folder: str) -> DataFrame:
    """What changes in the merged clean table when the batches are withdrawn that failed once
    before they landed."""
    rows = _prepared(spark, folder, keep=("updated_at", "batch_id"))
    manifest = read_table(spark, folder, "raw_batches")
    root = _target(spark, "withdraw_batches", folder)
    upsert.merge_landed_batches(rows, manifest, root, EMPLOYEE.keys)
    suspect = manifest.groupBy("batch_id").agg(F.count_distinct(F.when(F.col("status").isin("LANDED", "FAILED"), F.col("status"))).alias("n"))
    ids = [r["batch_id"] for r in suspect.where("n = 2").collect()]
    return upsert.withdraw_batches(spark, root, rows.schema, EMPLOYEE.keys, ids)


def landing_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each landed batch's numbers depart from everything landed before it."""
    rows = _prepared(spark, folder, keep=("updated_at", "batch_id"))
    landed = batches.landing_times(read_table(spark, folder, "raw_batches"))
    return batches.drift_by_batch(rows, landed, NUMERIC)


def clean_table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The inserts and updates that each landed batch brings to the merged clean table."""
    rows = _prepared(spark, folder, keep=("updated_at", "batch_id"))
    landed = batches.landing_times(read_table(spark, folder, "raw_batches"))
    return batches.changes_by_batch(rows, landed, EMPLOYEE.keys)


# --- People ------------------------------------------------------------------------


def merge_employee_master(spark: SparkSession, folder: str) -> DataFrame:
    """One record per person from both HR systems, each field from its newest usable value."""
    rows = categories.recode_with_curated(union_sources(spark, folder), read_table(spark, folder, "value_maps"))
    return people.master_records(rows)


def employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which department, state and pay applied to each person from when to when."""
    return people.history(recode_with_value_maps(spark, folder))


def monthly_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """People, payroll, joiners and moves per department at each month's end."""
    return people.monthly_headcount(employee_history(spark, folder))


def monthly_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How records that landed late changed each month's headcount and payroll."""
    rows = _prepared(spark, folder, keep=("updated_at", "batch_id"))
    rows = categories.recode_with_curated(rows, read_table(spark, folder, "value_maps"))
    landed = batches.landing_times(read_table(spark, folder, "raw_batches"))
    return people.monthly_restatements(batches.with_landing_time(rows, landed))


def link_unidentified_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each row of both HR systems that has no usable id."""
    rows = categories.recode_with_curated(union_sources(spark, folder), read_table(spark, folder, "value_maps"))
    return people.link_unidentified(rows)


def release_pay_data(spark: SparkSession, folder: str) -> DataFrame:
    """Current pay tiers for analysts, in groups of at least five people."""
    return people.release_pay(employee_history(spark, folder))


# --- Streaming ---------------------------------------------------------------------


def _stream_paths(spark: SparkSession, folder: str, job: str):
    from tablecare.streaming.employees import StreamPaths

    base = _target(spark, job, folder)
    source = f"{folder.rstrip('/')}/staff_raw*.parquet"
    return StreamPaths(source, f"{base}/data", f"{base}/_checkpoint")


def stream_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows cleaned row by row as landing files arrive, appended to a folder."""
    from tablecare.streaming import employees

    paths = _stream_paths(spark, folder, "stream_clean_rows")
    return employees.clean_rows(spark, paths, _raw(spark, folder).schema)


def stream_dq_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running PASS and FAIL counts kept while raw files stream in."""
    from tablecare.streaming import employees

    paths = _stream_paths(spark, folder, "stream_dq_counts")
    return employees.dq_counts(spark, paths, _raw(spark, folder).schema)


def stream_latest_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every employee key, maintained while rows stream in."""
    from tablecare.streaming import employees

    paths = _stream_paths(spark, folder, "stream_latest_per_employee")
    return employees.latest_per_key(spark, paths, _raw(spark, folder).schema)


def stream_confirmed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed rows cleaned and published once the landing manifest confirms their batch.
    How many still wait is logged."""
    from tablecare.streaming import employees

    paths = _stream_paths(spark, folder, "stream_confirmed_rows")
    manifest = f"{folder.rstrip('/')}/raw_batches*.parquet"
    rows, waiting = employees.confirmed_rows(
        spark, paths, _raw(spark, folder).schema, manifest, read_table(spark, folder, "raw_batches").schema
    )
    log.info("stream_confirmed_rows: %d rows wait for their batch", waiting)
    return rows
