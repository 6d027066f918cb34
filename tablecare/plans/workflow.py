"""The cleaning workflow: profile a raw table, decide which steps to run, apply them
in a fixed order, write the clean table and verify it.

``recommend`` profiles the whole table in three passes (one aggregation for NULL
and number checks, one for duplicates, one for categorical values) and returns
editable ``Steps`` plus the derived spelling maps.  ``apply`` builds one lazy plan:
every step is a projection except the outlier fences (one small aggregation whose
result becomes literals) and deduplication (one aggregation by key).  Row counts for
the reconciliation are observed while the plan runs, so no extra pass is needed.
"""

from __future__ import annotations

import logging
import uuid

from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablecare.operators import categories, dedup, enrich, outliers, profile, quality
from tablecare.operators.clean import prepare, snake_case_columns, typed_number
from tablecare.sources.local import local_table
from tablecare.sources.parquet import WriteResult, keep, read_back, write_parquet
from tablecare.spec import EMPLOYEE, ETL_VERSION, TableSpec

log = logging.getLogger("tablecare")

STEP_NAMES = (
    "snake_case",
    "trim_nulls",
    "clean_numerics",
    "standardize_cats",
    "detect_outliers",
    "remove_outliers",
    "dq_rules",
    "dedup",
    "data_enrichment",
    "audit",
)


@dataclass(frozen=True)
class Steps:
    """Which cleaning steps run.  Edit with ``dataclasses.replace`` before ``apply``."""

    snake_case: bool = True
    trim_nulls: bool = True
    clean_numerics: bool = True
    standardize_cats: bool = True
    detect_outliers: bool = True
    remove_outliers: bool = False
    dq_rules: bool = True
    dedup: bool = True
    data_enrichment: bool = True
    audit: bool = True

    def frame(self, spark: SparkSession) -> DataFrame:
        """``(step, enabled)`` in execution order."""
        flags = asdict(self)
        return local_table(
            spark, [(name, bool(flags[name])) for name in STEP_NAMES], "step string, enabled boolean"
        )


@dataclass(frozen=True)
class Profile:
    """Facts the recommendation is based on (all computed over the whole table).

    ``fences`` are the approximate quartiles of the cleaned numbers, computed in the
    same pass as the NULL and number checks so the cleaning run needs no pass of its
    own for them.  ``values`` holds the per-value counts of the categorical columns
    ``(column_name, value, n)``: a local table when it is small, from which the top
    values, variations and spelling maps are derived without another scan."""

    n_rows: int
    null_counts: dict[str, int]
    special_counts: dict[str, int]
    unparseable_counts: dict[str, int]
    duplicate_count: int
    variations: dict[str, bool]
    fences: dict[str, outliers.Fence]
    values: DataFrame


@dataclass(frozen=True)
class Recommendation:
    steps: Steps
    profile: Profile
    state_map: DataFrame
    department_map: DataFrame


def profile_facts(
    df: DataFrame, spec: TableSpec = EMPLOYEE, rel_error: float = 0.05
) -> Profile:
    """Profile the declared record columns of a raw table in three passes: one
    aggregation for row, NULL and number checks plus quartile sketches of the cleaned
    numbers; one for whole-row duplicates; one for per-value counts of the
    categoricals (kept as a small local table when it is one)."""
    raw = profile.record_text(df, spec)
    cols, nums, cats = spec.record_names, list(spec.numericals), list(spec.categoricals)
    accuracy = max(1, int(round(1.0 / rel_error)))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in cols]
    for c in nums:
        aggs.append(F.count_if(profile.special_number_text(c)).alias(f"special__{c}"))
        aggs.append(F.count_if(profile.unparseable_number_text(c)).alias(f"unparse__{c}"))
        number = typed_number(raw, c, spec.dtype(c)).cast("double")
        aggs.append(F.count(number).alias(f"n__{c}"))
        aggs.append(F.percentile_approx(number, list(outliers.QUARTILES), accuracy).alias(f"q__{c}"))
    row = raw.agg(*aggs).first()
    dup = profile.duplicates(raw).first()
    values = keep(profile.value_counts(raw, cats), "value-counts")
    var = profile.variations(profile.top_values(raw, cats, counts=values), cats).collect()
    fences = {}
    for c in nums:
        q = row[f"q__{c}"]
        q1, q3 = (None, None) if q is None else (float(q[0]), float(q[1]))
        fences[c] = outliers.Fence(int(row[f"n__{c}"]), q1, q3)
    return Profile(
        n_rows=int(row["__rows"]),
        null_counts={c: int(row[f"null__{c}"]) for c in cols},
        special_counts={c: int(row[f"special__{c}"]) for c in nums},
        unparseable_counts={c: int(row[f"unparse__{c}"]) for c in nums},
        duplicate_count=int(dup["duplicate_count"]),
        variations={r["column_name"]: bool(r["has_variations"]) for r in var},
        fences=fences,
        values=values,
    )


def profile_report(df: DataFrame, spec: TableSpec = EMPLOYEE) -> DataFrame:
    """All profile facts of a table as ``(column_name, metric, value DOUBLE)``, from the
    three passes of ``profile_facts``.  Table-level facts have a NULL ``column_name``."""
    facts = profile_facts(df, spec)
    rows = [
        (None, "n_rows", facts.n_rows),
        (None, "n_columns", len(spec.record_names)),
        (None, "duplicate_count", facts.duplicate_count),
    ]
    for c, n in facts.null_counts.items():
        rows.append((c, "null_count", n))
    for c, n in facts.special_counts.items():
        rows += [(c, "n_special", n), (c, "n_unparseable", facts.unparseable_counts[c])]
    distinct = profile.cardinality(df, list(spec.categoricals), counts=facts.values).collect()
    rows += [(r["column_name"], "n_distinct", r["n_distinct"]) for r in distinct]
    rows += [(c, "has_variations", int(v)) for c, v in facts.variations.items()]
    table = local_table(
        df.sparkSession, [(c, m, float(v)) for c, m, v in rows],
        "column_name string, metric string, value double",
    )
    share = profile.null_pct(F.col("value"), F.lit(facts.n_rows))
    nulls = table.where("metric = 'null_count'")
    return table.unionByName(nulls.select("column_name", F.lit("null_pct").alias("metric"), share.cast("double").alias("value")))


def maps_from_values(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """State and department maps derived from per-value counts ``(column_name,
    value, n)`` of the raw categoricals."""
    def column(name: str) -> DataFrame:
        return values.where(F.col("column_name") == F.lit(name)).select(
            F.col("value").alias(name)
        )

    return (
        categories.derive_mapping(column("state"), "state", categories.STATE_RULES),
        categories.derive_mapping(
            column("department"), "department", categories.DEPARTMENT_RULES
        ),
    )


def observed_maps(df: DataFrame, spec: TableSpec = EMPLOYEE) -> tuple[DataFrame, DataFrame]:
    """Both spelling maps from one pass over the raw categoricals."""
    values = keep(profile.value_counts(df, list(spec.categoricals)), "value-counts")
    return maps_from_values(values)


def recommend(df: DataFrame, spec: TableSpec = EMPLOYEE) -> Recommendation:
    """Decide the steps from the whole raw table.

    Always on: snake_case, detect_outliers, dq_rules, data_enrichment, audit.  Never
    on: remove_outliers (the caller opts in).  trim_nulls: any record column holds a
    NULL.  clean_numerics: a numeric column holds special or unparseable text.
    standardize_cats: the top values of a categorical vary in case or padding.
    dedup: whole-row duplicates exist.  Also returns the derived spelling maps.
    """
    facts = profile_facts(df, spec)
    steps = Steps(
        trim_nulls=any(v > 0 for v in facts.null_counts.values()),
        clean_numerics=any(
            facts.special_counts[c] > 0 or facts.unparseable_counts[c] > 0
            for c in spec.numericals
        ),
        standardize_cats=any(facts.variations.values()),
        dedup=facts.duplicate_count > 0,
    )
    state_map, department_map = maps_from_values(facts.values)
    return Recommendation(
        steps=steps, profile=facts, state_map=state_map, department_map=department_map
    )


@dataclass
class RunCounts:
    """Row counts observed during one run of ``apply``.

    With deduplication on and outlier removal off, every count is taken in the
    run's final stage (rows entering deduplication are carried through its
    aggregation), so retried tasks never inflate them."""

    steps_run: list[str]
    observations: dict[str, Observation] = field(default_factory=dict)

    def rows(self, name: str) -> int:
        if name == "input" and name not in self.observations:
            return int(self.observations["dedup"].get["rows_in"] or 0)
        return int(self.observations[name].get["rows"])

    def dq_summary(self) -> list[tuple[str, int]]:
        """Output rows per ``dq_status`` value that occurs, counted during the run."""
        got = self.observations["output"].get
        return [(v, int(got[v])) for v in ("PASS", "FAIL") if v in got and got[v] > 0]

    def reconciliation(self) -> list[tuple[int, str, int, int, int]]:
        """``(step_order, step, rows_in, rows_out, rows_removed)`` per step run, then
        ``total``.  Only outlier removal and deduplication can remove rows."""
        out, rows = [], self.rows("input")
        for i, step in enumerate(self.steps_run, start=1):
            after = self.rows(step) if step in self.observations else rows
            out.append((i, step, rows, after, rows - after))
            rows = after
        first = self.rows("input")
        out.append((len(self.steps_run) + 1, "total", first, rows, first - rows))
        return out

    def frame(self, spark: SparkSession) -> DataFrame:
        return local_table(
            spark,
            self.reconciliation(),
            "step_order int, step string, rows_in long, rows_out long, rows_removed long",
        )


def _observe(df: DataFrame, counts: RunCounts, name: str, *extra) -> DataFrame:
    obs = Observation(f"tablecare_{name}_{uuid.uuid4().hex}")
    counts.observations[name] = obs
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra)


OUTPUT_COLUMNS = (
    "employee_id", "employee_name", "department", "state", "salary", "age", "bonus",
    "outlier_salary", "outlier_age", "outlier_bonus",
    "dq_age_ok", "dq_salary_ok", "dq_bonus_ok", "dq_employee_id_ok", "dq_name_ok",
    "dq_status", "dq_score",
    "total_compensation", "bonus_percentage", "age_group", "compensation_tier",
    "source_system", "batch_id", "ingestion_ts", "etl_version",
)


def typed_rows(df: DataFrame, steps: Steps, spec: TableSpec = EMPLOYEE,
               keep: tuple[str, ...] = ("updated_at",)) -> DataFrame:
    """Rename (always, failing on a collision) and type the record columns.

    With trim_nulls and clean_numerics on these are the prepared rows; with
    clean_numerics off numbers are read strictly; with trim_nulls off text is kept
    as it is."""
    renamed = snake_case_columns(df)
    return prepare(renamed, spec, keep=keep, trim_text=steps.trim_nulls,
                   clean_numbers=steps.clean_numerics)


def standardize_prepared(
    rows: DataFrame, state_map: DataFrame, department_map: DataFrame
) -> DataFrame:
    """Recode prepared state and department through maps derived from raw values,
    then trim and upper-case them."""
    return categories.standardize(rows, state_map, department_map)


def apply(
    df: DataFrame,
    steps: Steps,
    state_map: DataFrame,
    department_map: DataFrame,
    source_system: str,
    batch_id: str,
    ingestion_ts: datetime,
    spec: TableSpec = EMPLOYEE,
    rel_error: float = 0.05,
    extra: tuple[str, ...] = (),
    fences: dict[str, outliers.Fence] | None = None,
    value_maps: DataFrame | None = None,
) -> tuple[DataFrame, RunCounts]:
    """Apply the enabled steps in the fixed order and return the lazy result with
    its row counters (filled in when the result is first computed).

    Order: snake_case and typing, standardize_cats, detect_outliers (fences over
    all typed rows, before deduplication), remove_outliers, dq_rules, dedup (newest
    ``updated_at`` per key), data_enrichment, audit.  ``extra`` names further input
    columns to carry to the end (after ``etl_version``).  ``fences`` may hold
    quartiles already computed over the same typed rows (``Profile.fences``), which
    saves a pass.  With ``value_maps`` (a curated ``(map_name, raw_value,
    standard_value)`` table) standardize_cats recodes through it instead of the
    derived maps.  The last observation, ``output``, also counts rows per
    ``dq_status``.
    """
    order_by = spec.order_by
    keep = tuple(dict.fromkeys((order_by,) + tuple(extra)))
    rows = typed_rows(df, steps, spec, keep=keep)
    counts = RunCounts(steps_run=[])
    given_fences = fences
    run = counts.steps_run
    if steps.snake_case:
        run.append("snake_case")
    if steps.trim_nulls:
        run.append("trim_nulls")
    if steps.clean_numerics:
        run.append("clean_numerics")
    if steps.standardize_cats:
        rows = (
            standardize_prepared(rows, state_map, department_map)
            if value_maps is None
            else categories.recode_with_curated(rows, value_maps)
        )
        run.append("standardize_cats")
    fences = None
    if steps.detect_outliers:
        fences = given_fences or outliers.approx_quartiles(rows, spec.numericals, rel_error)
    if not steps.dedup or steps.remove_outliers:
        rows = _observe(rows, counts, "input")
    if fences is not None:
        rows = outliers.flag(rows, fences)
        run.append("detect_outliers")
    if steps.remove_outliers:
        flags = [f"outlier_{c}" for c in spec.numericals if f"outlier_{c}" in rows.columns]
        rows = _observe(outliers.remove(rows, flags), counts, "remove_outliers")
        run.append("remove_outliers")
    if steps.dq_rules:
        rows = quality.apply_rules(rows)
        run.append("dq_rules")
    if steps.dedup:
        # The rows entering deduplication are counted per key inside the aggregation
        # and summed in the final stage, where a retried task is never counted twice.
        latest = dedup.dedup_latest(rows, spec.keys, order_by, count_as="__rows_in")
        rows = _observe(
            latest, counts, "dedup", F.sum("__rows_in").alias("rows_in")
        ).drop("__rows_in")
        run.append("dedup")
    rows = rows.drop(order_by) if order_by not in extra else rows
    if steps.data_enrichment:
        rows = enrich.enrich(rows)
        run.append("data_enrichment")
    if steps.audit:
        rows = enrich.audit(rows, source_system, batch_id, ingestion_ts, ETL_VERSION)
        run.append("audit")
    ordered = [c for c in OUTPUT_COLUMNS if c in rows.columns]
    ordered += [c for c in extra if c in rows.columns and c not in ordered]
    verdicts = []
    if steps.dq_rules:
        verdicts = [
            F.count_if(F.col("dq_status") == F.lit(v)).alias(v) for v in ("PASS", "FAIL")
        ]
    return _observe(rows.select(*ordered), counts, "output", *verdicts), counts


@dataclass
class CurateResult:
    recommendation: Recommendation
    steps: Steps
    write: WriteResult
    counts: RunCounts
    dq_summary: list[tuple[str, int]]
    output: DataFrame


def curate(
    df: DataFrame,
    target: str,
    source_system: str,
    batch_id: str,
    ingestion_ts: datetime,
    steps: Steps | None = None,
    spec: TableSpec = EMPLOYEE,
    value_maps: DataFrame | None = None,
) -> CurateResult:
    """The whole job: profile, apply the recommended (or given) steps, overwrite
    ``target`` with Snappy Parquet, read it back and verify the row count.
    ``value_maps`` replaces the derived spelling maps with curated ones.

    Raises if the write fails or the read-back count differs."""
    rec = recommend(df, spec)
    chosen = rec.steps if steps is None else steps
    fences = rec.profile.fences if chosen.clean_numerics else None
    result, counts = apply(
        df, chosen, rec.state_map, rec.department_map, source_system, batch_id,
        ingestion_ts, spec, fences=fences, value_maps=value_maps,
    )
    written = write_parquet(result, target)
    out = read_back(df.sparkSession, target, result.schema)
    dq = counts.dq_summary() if chosen.dq_rules else []
    log.info("wrote %d rows to %s", written.rows_written, target)
    for step_order, step, rows_in, rows_out, removed in counts.reconciliation():
        log.info("step %d %s: %d in, %d out, %d removed", step_order, step, rows_in, rows_out, removed)
    for status, n in dq:
        log.info("dq_status %s: %d rows", status, n)
    return CurateResult(rec, chosen, written, counts, dq, out)


def with_steps(steps: Steps, **changes: bool) -> Steps:
    return replace(steps, **changes)


__all__ = [
    "OUTPUT_COLUMNS",
    "STEP_NAMES",
    "CurateResult",
    "Profile",
    "Recommendation",
    "RunCounts",
    "Steps",
    "apply",
    "curate",
    "maps_from_values",
    "observed_maps",
    "profile_facts",
    "recommend",
    "standardize_prepared",
    "typed_rows",
    "with_steps",
]
