"""The results of the jobs in ``tablecare.plans.jobs``, stated as DuckDB SQL.

Each constant is one query over the landing tables registered as views under their
own names (``staff_raw``, ``staff_export``, ``raw_batches``, ``value_maps``).  The
test suite runs a job with Spark and the matching query with DuckDB and compares
the rows.  Only jobs whose result is fully determined have a query here; jobs with
approximate quartiles, arbitrary survivors or run timestamps are tested by their
laws instead.

The expression helpers below spell the same rules as the Spark column functions:
RE2 regular expressions anchored at both ends, ``trim(x, ' ')`` for U+0020-only
trimming (DuckDB's plain ``trim`` also removes no-break spaces), ``'g'`` for global
replacement and ``try_cast`` after validation.
"""

from __future__ import annotations

# White space in the broad sense of a general-purpose strip() (RE2 class).
_WS = r"[\t-\r\x1C-\x20\x{85}\pZ]"
_CONTROL = r"[\x00-\x1F\x7F]"
_PLAIN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SCIENTIFIC = r"^[+-]?[0-9]+(\.[0-9]*)?[eE][+-]?[0-9]+$"
_STRIPPED = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _hygiene(x: str) -> str:
    return f"regexp_replace(nullif(trim({x}, ' '), ''), '{_CONTROL}', '', 'g')"


def _plain_number(x: str) -> str:
    return f"CASE WHEN regexp_matches({_strip(x)}, '{_PLAIN}') THEN try_cast({_strip(x)} AS DOUBLE) END"


def _clean_number(x: str) -> str:
    kept = f"regexp_replace({x}, '[^0-9.\\-]', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({_strip(x)}, '{_SCIENTIFIC}') THEN try_cast({_strip(x)} AS DOUBLE) "
        f"WHEN regexp_matches({kept}, '{_STRIPPED}') THEN try_cast({kept} AS DOUBLE) END"
    )


def _to_int(d: str) -> str:
    return (
        f"CASE WHEN trunc({d}) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(trunc({d}) AS INTEGER) END"
    )


def _normalized(x: str) -> str:
    return f"CASE WHEN upper({_strip(x)}) <> '' THEN upper({_strip(x)}) END"


PREPARED_COLUMNS = "employee_id, employee_name, department, state, salary, age, bonus, updated_at"


def _prepared(extra: str = "") -> str:
    return f"""
SELECT {_hygiene('employee_id')} AS employee_id,
       {_hygiene('employee_name')} AS employee_name,
       {_hygiene('department')} AS department,
       {_hygiene('state')} AS state,
       {_clean_number('salary')} AS salary,
       {_to_int(_clean_number('age'))} AS age,
       {_clean_number('bonus')} AS bonus,
       updated_at{extra}
FROM staff_raw"""


_STATE_MAP = f"""
SELECT lookup_key,
       CASE WHEN length(lookup_key) = 2 THEN lookup_key
            WHEN lookup_key IN ('CALIFORNIA', 'CAL') THEN 'CA'
            WHEN lookup_key IN ('NEW YORK', 'NYC') THEN 'NY'
            WHEN lookup_key IN ('TEXAS', 'TXS') THEN 'TX'
            ELSE substring(lookup_key, 1, 2) END AS canonical
FROM (SELECT DISTINCT upper({_strip('state')}) AS lookup_key
      FROM {{source}} WHERE state IS NOT NULL AND state <> '')"""

_DEPARTMENT_MAP = f"""
SELECT lookup_key,
       CASE WHEN contains(lookup_key, 'HR') OR contains(lookup_key, 'HUMAN') THEN 'HUMAN RESOURCES'
            WHEN contains(lookup_key, 'IT') OR contains(lookup_key, 'TECH') THEN 'TECHNOLOGY'
            WHEN contains(lookup_key, 'FIN') OR contains(lookup_key, 'ACCOUNT') THEN 'FINANCE'
            WHEN contains(lookup_key, 'SALE') THEN 'SALES'
            WHEN contains(lookup_key, 'MARKET') OR contains(lookup_key, 'MKT') THEN 'MARKETING'
            ELSE lookup_key END AS canonical
FROM (SELECT DISTINCT upper({_strip('department')}) AS lookup_key
      FROM {{source}} WHERE department IS NOT NULL AND department <> '')"""

_STANDARDIZED = f"""
WITH prepared AS ({_prepared()}),
state_map AS ({_STATE_MAP.replace('{source}', 'staff_raw')}),
department_map AS ({_DEPARTMENT_MAP.replace('{source}', 'staff_raw')})
SELECT p.employee_id, p.employee_name,
       upper(trim(CASE WHEN p.department IS NULL THEN NULL
                       WHEN d.lookup_key IS NOT NULL THEN d.canonical
                       ELSE p.department END, ' ')) AS department,
       upper(trim(CASE WHEN p.state IS NULL THEN NULL
                       WHEN s.lookup_key IS NOT NULL THEN upper(s.canonical)
                       ELSE upper(p.state) END, ' ')) AS state,
       p.salary, p.age, p.bonus, p.updated_at
FROM prepared p
LEFT JOIN state_map s ON upper(p.state) = s.lookup_key
LEFT JOIN department_map d ON p.department = d.lookup_key"""

_FLAGS = f"""
       (age IS NULL OR age BETWEEN 18 AND 70) AS dq_age_ok,
       (salary IS NULL OR salary BETWEEN 1000 AND 500000) AS dq_salary_ok,
       (bonus IS NULL OR bonus BETWEEN 0 AND 200000) AS dq_bonus_ok,
       CASE WHEN employee_id IS NULL THEN false
            ELSE ({_plain_number('employee_id')}) >= 1 END AS dq_employee_id_ok,
       (employee_name IS NOT NULL AND length(trim(employee_name, ' ')) >= 2) AS dq_name_ok"""

_FLAG_NAMES = ("dq_age_ok", "dq_salary_ok", "dq_bonus_ok", "dq_employee_id_ok", "dq_name_ok")
_STATUS_ANY = (
    "CASE WHEN " + " OR ".join(f"coalesce({f}, false)" for f in _FLAG_NAMES)
    + " THEN 'PASS' ELSE 'FAIL' END"
)
_STATUS_ALL = (
    "CASE WHEN " + " AND ".join(f"coalesce({f}, false)" for f in _FLAG_NAMES)
    + " THEN 'PASS' ELSE 'FAIL' END"
)
_SCORE = "round((" + " + ".join(f"CAST({f} AS INTEGER)" for f in _FLAG_NAMES) + ") / 5.0 * 100, 2)"

_DQ_ROWS = f"""
WITH prepared AS ({_prepared()}),
flagged AS (SELECT {PREPARED_COLUMNS}, {_FLAGS} FROM prepared)
SELECT *, {_STATUS_ANY} AS dq_status, {_SCORE} AS dq_score FROM flagged"""

_TOTAL = "coalesce(salary, 0) + coalesce(bonus, 0)"
_BONUS_PCT = "CASE WHEN salary > 0 THEN bonus / salary * 100 ELSE 0.0 END"
_AGE_GROUP = (
    "CASE WHEN age < 25 THEN 'Under 25' WHEN age < 35 THEN '25-34' "
    "WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' ELSE '55+' END"
)


def _tier(total: str) -> str:
    return (
        f"CASE WHEN {total} < 50000 THEN 'Entry' WHEN {total} < 100000 THEN 'Mid' "
        f"WHEN {total} < 200000 THEN 'Senior' ELSE 'Executive' END"
    )


RAW_COLUMNS = (
    "employee_id", "employee_name", "department", "state", "salary", "age", "bonus",
    "updated_at", "batch_id", "source_file", "remarks",
)
_RAW_TEXT = ("employee_id", "employee_name", "department", "state", "salary", "age",
             "bonus", "source_file", "remarks")


def _raw_select(replace: dict[str, str]) -> str:
    return ", ".join(f"{replace[c]} AS {c}" if c in replace else c for c in RAW_COLUMNS)


# --- Cleaning ----------------------------------------------------------------------

PREPARE_ROWS = _prepared()

CONFORM_SCHEMA = f"""
SELECT employee_id, employee_name, department, state,
       {_plain_number('salary')} AS salary,
       {_to_int(_plain_number('age'))} AS age,
       {_plain_number('bonus')} AS bonus
FROM staff_raw"""

SNAKE_CASE_COLUMNS = """
SELECT RecordSeq AS record_seq, EmployeeID AS employee_id, EmployeeName AS employee_name,
       Department AS department, State AS state, Salary AS salary, Age AS age,
       Bonus AS bonus, UpdatedAt AS updated_at, HRSystemCode AS hr_system_code,
       BatchID AS batch_id
FROM staff_export"""

TRIM_BLANK_TO_NULL = (
    "SELECT "
    + _raw_select({c: f"nullif(trim({c}, ' '), '')" for c in _RAW_TEXT})
    + " FROM staff_raw"
)

STRIP_CONTROL_CHARS = (
    "SELECT " + _raw_select({c: _hygiene(c) for c in _RAW_TEXT}) + " FROM staff_raw"
)

CLEAN_NUMERICS = (
    "SELECT "
    + _raw_select({c: _clean_number(c) for c in ("salary", "age", "bonus")})
    + " FROM staff_raw"
)

# --- Categories --------------------------------------------------------------------

DERIVE_STATE_MAP = _STATE_MAP.replace("{source}", "staff_raw")
DERIVE_DEPARTMENT_MAP = _DEPARTMENT_MAP.replace("{source}", "staff_raw")

RECODE_STATE = f"""
WITH state_map AS ({DERIVE_STATE_MAP})
SELECT {_raw_select({c: 'r.' + c for c in RAW_COLUMNS if c != 'state'} | {'state': "CASE WHEN r.state IS NULL THEN NULL WHEN m.lookup_key IS NOT NULL THEN upper(m.canonical) ELSE upper(r.state) END"})}
FROM staff_raw r LEFT JOIN state_map m ON upper(r.state) = m.lookup_key"""

RECODE_DEPARTMENT = f"""
WITH department_map AS ({DERIVE_DEPARTMENT_MAP})
SELECT {_raw_select({c: 'r.' + c for c in RAW_COLUMNS if c != 'department'} | {'department': "CASE WHEN r.department IS NULL THEN NULL WHEN m.lookup_key IS NOT NULL THEN m.canonical ELSE r.department END"})}
FROM staff_raw r LEFT JOIN department_map m ON r.department = m.lookup_key"""

UPPER_CATEGORICALS = (
    "SELECT "
    + _raw_select({c: f"upper(trim({c}, ' '))" for c in ("department", "state")})
    + " FROM staff_raw"
)

STANDARDIZE_CATEGORICALS = _STANDARDIZED

RECODE_WITH_VALUE_MAPS = f"""
WITH prepared AS ({_prepared()}),
maps AS (
  SELECT map_name, {_normalized('raw_value')} AS lookup_key, min(standard_value) AS canonical
  FROM value_maps WHERE {_normalized('raw_value')} IS NOT NULL GROUP BY 1, 2)
SELECT p.employee_id, p.employee_name,
       CASE WHEN p.department IS NULL THEN NULL WHEN d.lookup_key IS NOT NULL THEN d.canonical
            ELSE {_normalized('p.department')} END AS department,
       CASE WHEN p.state IS NULL THEN NULL WHEN s.lookup_key IS NOT NULL THEN s.canonical
            ELSE {_normalized('p.state')} END AS state,
       p.salary, p.age, p.bonus, p.updated_at
FROM prepared p
LEFT JOIN (SELECT * FROM maps WHERE map_name = 'state') s
  ON {_normalized('p.state')} = s.lookup_key
LEFT JOIN (SELECT * FROM maps WHERE map_name = 'department') d
  ON {_normalized('p.department')} = d.lookup_key"""

CURATED_MAP_COVERAGE = f"""
WITH v AS (
  SELECT 'department' AS column_name, department AS value FROM staff_raw
  UNION ALL SELECT 'state', state FROM staff_raw
  UNION ALL SELECT 'department', Department FROM staff_export
  UNION ALL SELECT 'state', State FROM staff_export),
counted AS (
  SELECT column_name, {_normalized('value')} AS lookup_key, CAST(count(*) AS BIGINT) AS n_rows
  FROM v WHERE {_normalized('value')} IS NOT NULL GROUP BY 1, 2),
maps AS (
  SELECT map_name, {_normalized('raw_value')} AS lookup_key, min(standard_value) AS canonical
  FROM value_maps WHERE {_normalized('raw_value')} IS NOT NULL GROUP BY 1, 2)
SELECT c.column_name, c.lookup_key, c.n_rows, m.canonical AS standard_value,
       m.canonical IS NOT NULL AS covered
FROM counted c LEFT JOIN maps m ON m.map_name = c.column_name AND m.lookup_key = c.lookup_key"""

DISTINCT_VALUES = """
SELECT DISTINCT 'department' AS column_name, department AS value FROM staff_raw WHERE department IS NOT NULL
UNION ALL
SELECT DISTINCT 'state', state FROM staff_raw WHERE state IS NOT NULL"""

# --- Enrichment --------------------------------------------------------------------

TOTAL_COMPENSATION = f"SELECT {PREPARED_COLUMNS}, {_TOTAL} AS total_compensation FROM ({_prepared()})"
BONUS_PERCENTAGE = f"SELECT {PREPARED_COLUMNS}, {_BONUS_PCT} AS bonus_percentage FROM ({_prepared()})"
AGE_GROUP = f"SELECT {PREPARED_COLUMNS}, {_AGE_GROUP} AS age_group FROM ({_prepared()})"
COMPENSATION_TIER = (
    f"SELECT {PREPARED_COLUMNS}, {_TOTAL} AS total_compensation, "
    f"{_tier(_TOTAL)} AS compensation_tier FROM ({_prepared()})"
)

DEPARTMENT_PAY_SUMMARY = f"""
SELECT department, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT struct_pack(i := employee_id, n := employee_name)) AS BIGINT) AS n_keys,
       CAST(count(salary) AS BIGINT) AS n_salary, avg(salary) AS avg_salary,
       max(salary) AS max_salary, avg({_TOTAL}) AS avg_total_compensation
FROM ({_STANDARDIZED}) GROUP BY department"""

COMPENSATION_TIER_COUNTS = f"""
SELECT {_AGE_GROUP} AS age_group, {_tier(_TOTAL)} AS compensation_tier,
       CAST(count(*) AS BIGINT) AS n_rows
FROM ({_prepared()}) GROUP BY 1, 2"""

# --- Quality -----------------------------------------------------------------------


def _one_flag(name: str) -> str:
    expr = {
        "dq_age_ok": "(age IS NULL OR age BETWEEN 18 AND 70)",
        "dq_salary_ok": "(salary IS NULL OR salary BETWEEN 1000 AND 500000)",
        "dq_bonus_ok": "(bonus IS NULL OR bonus BETWEEN 0 AND 200000)",
        "dq_employee_id_ok": (
            f"CASE WHEN employee_id IS NULL THEN false "
            f"ELSE ({_plain_number('employee_id')}) >= 1 END"
        ),
        "dq_name_ok": "(employee_name IS NOT NULL AND length(trim(employee_name, ' ')) >= 2)",
    }[name]
    return f"SELECT {PREPARED_COLUMNS}, {expr} AS {name} FROM ({_prepared()})"


DQ_AGE_RANGE = _one_flag("dq_age_ok")
DQ_SALARY_RANGE = _one_flag("dq_salary_ok")
DQ_BONUS_RANGE = _one_flag("dq_bonus_ok")
DQ_POSITIVE_ID = _one_flag("dq_employee_id_ok")
DQ_NAME_LENGTH = _one_flag("dq_name_ok")

DQ_RULES = _DQ_ROWS
DQ_STATUS = f"SELECT {PREPARED_COLUMNS}, dq_status FROM ({_DQ_ROWS})"
DQ_SCORE = f"SELECT {PREPARED_COLUMNS}, dq_score FROM ({_DQ_ROWS})"
DQ_STATUS_REQUIRE_ALL = f"""
WITH prepared AS ({_prepared()}),
flagged AS (SELECT {PREPARED_COLUMNS}, {_FLAGS} FROM prepared)
SELECT {PREPARED_COLUMNS}, {_STATUS_ALL} AS dq_status FROM flagged"""
DQ_SUMMARY = f"SELECT dq_status, CAST(count(*) AS BIGINT) AS n FROM ({_DQ_ROWS}) GROUP BY 1"
DQ_FAILURES_BY_RULE = " UNION ALL ".join(
    f"SELECT '{f}' AS rule, CAST(count_if({f}) AS BIGINT) AS n_true, "
    f"CAST(count_if(NOT {f}) AS BIGINT) AS n_false, "
    f"CAST(count_if({f} IS NULL) AS BIGINT) AS n_null FROM ({_DQ_ROWS})"
    for f in _FLAG_NAMES
)
DQ_FAILURES_BY_DEPARTMENT = f"""
WITH s AS ({_STANDARDIZED}),
d AS (SELECT *, {_FLAGS} FROM s),
c AS (SELECT department, count(*) AS n_rows,
             count_if({_STATUS_ANY} = 'FAIL') AS n_fail,
             count_if({_STATUS_ALL} = 'FAIL') AS n_fail_strict,
             """ + ", ".join(f"count_if(NOT {f}) AS n_{f}_false" for f in _FLAG_NAMES) + f"""
      FROM d GROUP BY department)
SELECT department, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_fail AS BIGINT) AS n_fail,
       round(n_fail / n_rows * 100.0, 2) AS fail_pct,
       CAST(n_fail_strict AS BIGINT) AS n_fail_strict,
       """ + ", ".join(f"CAST(n_{f}_false AS BIGINT) AS n_{f}_false" for f in _FLAG_NAMES) + """
FROM c"""
RULE_OUTCOME_PATTERNS = (
    "SELECT " + " || ".join(
        f"CASE WHEN {f} THEN 'T' WHEN NOT {f} THEN 'F' ELSE 'N' END" for f in _FLAG_NAMES
    ) + f" AS pattern, dq_status, CAST(count(*) AS BIGINT) AS n_rows FROM ({_DQ_ROWS}) GROUP BY 1, 2"
)

BATCH_QUALITY = f"""
WITH p AS ({_prepared(', batch_id')}),
d AS (SELECT *, {_FLAGS} FROM p),
s AS (SELECT batch_id, salary, age, {_STATUS_ANY} AS dq_status FROM d),
l AS (SELECT batch_id, max(landed_at) AS landed_at FROM raw_batches
      WHERE status = 'LANDED' GROUP BY 1),
b AS (SELECT batch_id, count(*) AS n_rows, count_if(dq_status = 'PASS') AS n_pass,
             count_if(dq_status = 'FAIL') AS n_fail, count_if(salary IS NULL) AS n_salary_missing,
             count_if(age IS NULL) AS n_age_missing FROM s GROUP BY 1)
SELECT b.batch_id, l.landed_at, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_pass AS BIGINT) AS n_pass,
       CAST(n_fail AS BIGINT) AS n_fail, round(n_fail / n_rows * 100.0, 2) AS fail_pct,
       CAST(n_salary_missing AS BIGINT) AS n_salary_missing,
       CAST(n_age_missing AS BIGINT) AS n_age_missing
FROM b JOIN l USING (batch_id)"""

QUARANTINE_FAILED_ROWS = f"SELECT * FROM ({_DQ_ROWS}) WHERE dq_status = 'FAIL'"

# --- Outliers and deduplication ----------------------------------------------------

IQR_FENCES_EXACT = f"""
WITH prepared AS ({_prepared()}),
v AS (SELECT 'salary' AS c, salary AS x FROM prepared WHERE salary IS NOT NULL
      UNION ALL SELECT 'age', CAST(age AS DOUBLE) FROM prepared WHERE age IS NOT NULL
      UNION ALL SELECT 'bonus', bonus FROM prepared WHERE bonus IS NOT NULL),
r AS (SELECT c, x, row_number() OVER (PARTITION BY c ORDER BY x) AS rn,
             count(*) OVER (PARTITION BY c) AS n FROM v),
q AS (SELECT c, max(n) AS n,
             max(CASE WHEN rn = ceil(0.25 * n) THEN x END) AS q1,
             max(CASE WHEN rn = ceil(0.75 * n) THEN x END) AS q3 FROM r GROUP BY c),
names AS (SELECT * FROM (VALUES ('salary'), ('age'), ('bonus')) t(c))
SELECT names.c AS column_name, CAST(coalesce(q.n, 0) AS BIGINT) AS n_values, q.q1, q.q3,
       q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
FROM names LEFT JOIN q ON names.c = q.c"""

REPEATED_KEYS = f"""
WITH d AS (SELECT {PREPARED_COLUMNS}, count(*) AS c FROM ({_prepared()}) GROUP BY ALL)
SELECT employee_id, employee_name, CAST(sum(c) AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_distinct, max(updated_at) AS latest_updated_at
FROM d GROUP BY 1, 2 HAVING sum(c) >= 2"""

# --- Profiling ---------------------------------------------------------------------

_RECORD = ("employee_id", "employee_name", "department", "state", "salary", "age", "bonus")

PROFILE_SHAPE = "SELECT CAST(count(*) AS BIGINT) AS n_rows, 7 AS n_columns FROM staff_raw"

PROFILE_NULLS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(100.0 * count_if({c} IS NULL) / count(*), 2) END "
    f"AS null_pct FROM staff_raw"
    for c in _RECORD
)

PROFILE_DUPLICATES = f"""
SELECT CAST(n_rows AS BIGINT) AS n_rows, CAST(n_distinct AS BIGINT) AS n_distinct,
       CAST(n_rows - n_distinct AS BIGINT) AS duplicate_count,
       n_rows - n_distinct > 0 AS has_duplicates
FROM (SELECT (SELECT count(*) FROM staff_raw) AS n_rows,
             (SELECT count(*) FROM (SELECT DISTINCT {', '.join(_RECORD)} FROM staff_raw)) AS n_distinct)"""

def _visible(c: str) -> str:
    return f"regexp_matches({c}, '[^\\t-\\r\\x1C-\\x20\\x{{85}}\\pZ]')"


def _special(c: str) -> str:
    return (
        f"({c} IS NOT NULL AND {_visible(c)} AND "
        f"NOT regexp_matches(translate({c}, '.-$,', ''), '^[0-9]+$'))"
    )


def _unparseable(c: str) -> str:
    return f"({_visible(c)} AND NOT regexp_matches({_strip(c)}, '{_PLAIN}'))"


PROFILE_NUMERIC_DIRT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({_special(c)}) AS BIGINT) AS n_special, "
    f"CAST(count_if({_unparseable(c)}) AS BIGINT) AS n_unparseable, "
    f"count_if({_special(c)}) > 0 OR count_if({_unparseable(c)}) > 0 AS dirty FROM staff_raw"
    for c in ("salary", "age", "bonus")
)

_VALUE_COUNTS = """
SELECT 'department' AS column_name, department AS value, count(*) AS n FROM staff_raw GROUP BY 2
UNION ALL
SELECT 'state', state, count(*) FROM staff_raw GROUP BY 2"""

PROFILE_TOP_VALUES = f"""
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS n FROM (
  SELECT column_name, value, n,
         row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rank
  FROM ({_VALUE_COUNTS}) WHERE value IS NOT NULL) WHERE rank <= 10"""

PROFILE_VARIATIONS = f"""
WITH top AS ({PROFILE_TOP_VALUES}),
names AS (SELECT * FROM (VALUES ('department'), ('state')) t(column_name))
SELECT names.column_name,
       coalesce(bool_or(top.value <> {_strip('top.value')} OR top.value <> upper(top.value)), false)
         AS has_variations
FROM names LEFT JOIN top ON names.column_name = top.column_name GROUP BY 1"""

PROFILE_CARDINALITY = f"""
SELECT column_name, CAST(count(*) AS BIGINT) AS n_distinct FROM ({_VALUE_COUNTS}) GROUP BY 1"""

PROFILE_REPORT = f"""
SELECT CAST(NULL AS VARCHAR) AS column_name, 'n_rows' AS metric, CAST(n_rows AS DOUBLE) AS value FROM ({PROFILE_SHAPE})
UNION ALL SELECT NULL, 'n_columns', CAST(n_columns AS DOUBLE) FROM ({PROFILE_SHAPE})
UNION ALL SELECT NULL, 'duplicate_count', CAST(duplicate_count AS DOUBLE) FROM ({PROFILE_DUPLICATES})
UNION ALL SELECT column_name, 'null_count', CAST(null_count AS DOUBLE) FROM ({PROFILE_NULLS})
UNION ALL SELECT column_name, 'null_pct', CAST(null_pct AS DOUBLE) FROM ({PROFILE_NULLS})
UNION ALL SELECT column_name, 'n_special', CAST(n_special AS DOUBLE) FROM ({PROFILE_NUMERIC_DIRT})
UNION ALL SELECT column_name, 'n_unparseable', CAST(n_unparseable AS DOUBLE) FROM ({PROFILE_NUMERIC_DIRT})
UNION ALL SELECT column_name, 'n_distinct', CAST(n_distinct AS DOUBLE) FROM ({PROFILE_CARDINALITY})
UNION ALL SELECT column_name, 'has_variations', CASE WHEN has_variations THEN 1.0 ELSE 0.0 END FROM ({PROFILE_VARIATIONS})"""

RECOMMEND_STEPS = f"""
WITH nulls AS (SELECT max(null_count) > 0 AS any_null FROM ({PROFILE_NULLS})),
dirt AS (SELECT bool_or(dirty) AS any_dirty FROM ({PROFILE_NUMERIC_DIRT})),
var AS (SELECT bool_or(has_variations) AS any_var FROM ({PROFILE_VARIATIONS})),
dup AS (SELECT has_duplicates FROM ({PROFILE_DUPLICATES}))
SELECT * FROM (VALUES ('snake_case', true), ('detect_outliers', true), ('dq_rules', true),
                      ('data_enrichment', true), ('audit', true), ('remove_outliers', false)) t(step, enabled)
UNION ALL SELECT 'trim_nulls', any_null FROM nulls
UNION ALL SELECT 'clean_numerics', any_dirty FROM dirt
UNION ALL SELECT 'standardize_cats', any_var FROM var
UNION ALL SELECT 'dedup', has_duplicates FROM dup"""

ROW_RECONCILIATION = f"""
WITH n AS (SELECT CAST(count(*) AS BIGINT) AS rows_in FROM staff_raw),
k AS (SELECT CAST(count(*) AS BIGINT) AS rows_out
      FROM (SELECT DISTINCT employee_id, employee_name FROM ({_prepared()}))),
steps AS (SELECT * FROM (VALUES (1, 'snake_case'), (2, 'trim_nulls'), (3, 'clean_numerics'),
          (4, 'standardize_cats'), (5, 'detect_outliers'), (6, 'dq_rules'), (7, 'dedup'),
          (8, 'data_enrichment'), (9, 'audit'), (10, 'total')) t(step_order, step))
SELECT CAST(step_order AS INTEGER) AS step_order, step,
       CASE WHEN step_order <= 7 OR step = 'total' THEN n.rows_in ELSE k.rows_out END AS rows_in,
       CASE WHEN step_order < 7 THEN n.rows_in ELSE k.rows_out END AS rows_out,
       CAST((CASE WHEN step_order <= 7 OR step = 'total' THEN n.rows_in ELSE k.rows_out END)
          - (CASE WHEN step_order < 7 THEN n.rows_in ELSE k.rows_out END) AS BIGINT) AS rows_removed
FROM steps, n, k"""

# --- Writes read back --------------------------------------------------------------

WRITE_SILVER_PARQUET = PREPARE_ROWS

_PARTITION_INPUT = f"""
SELECT employee_id, employee_name, nullif(department, '') AS department,
       nullif(state, '') AS state, salary, age, bonus, updated_at
FROM ({_STANDARDIZED})"""

WRITE_BY_DEPARTMENT = _PARTITION_INPUT
WRITE_BY_STATE_DEPARTMENT = _PARTITION_INPUT

# --- Sources and batches -----------------------------------------------------------

UNION_SOURCES = f"""
SELECT 'hr_main' AS source, {PREPARED_COLUMNS}, batch_id FROM ({_prepared(', batch_id')})
UNION ALL
SELECT 'hr_export', CAST(EmployeeID AS VARCHAR), {_hygiene('EmployeeName')},
       {_hygiene('Department')}, {_hygiene('State')}, {_clean_number('Salary')},
       Age, CASE WHEN isnan(Bonus) THEN NULL ELSE Bonus END, UpdatedAt, BatchID
FROM staff_export"""

_RAW_CATEGORIES = """(SELECT department, state FROM staff_raw
  UNION ALL SELECT Department AS department, State AS state FROM staff_export) AS src"""
_EMPLOYEE_NUMBER = r"^[Ee]?0*([0-9]+)(\.0*)?$"
_VERSION_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ("updated_at", "employee_name", "department", "state", "salary")
)

EXPORT_CONFLICTS = f"""
WITH rows AS ({UNION_SOURCES}),
state_map AS ({_STATE_MAP.replace('{source}', _RAW_CATEGORIES)}),
department_map AS ({_DEPARTMENT_MAP.replace('{source}', _RAW_CATEGORIES)}),
std AS (
  SELECT p.source, p.employee_id, p.employee_name,
         upper(trim(CASE WHEN p.department IS NULL THEN NULL
                         WHEN d.lookup_key IS NOT NULL THEN d.canonical
                         ELSE p.department END, ' ')) AS department,
         upper(trim(CASE WHEN p.state IS NULL THEN NULL
                         WHEN s.lookup_key IS NOT NULL THEN upper(s.canonical)
                         ELSE upper(p.state) END, ' ')) AS state,
         p.salary, p.updated_at,
         CASE WHEN regexp_matches(p.employee_id, '{_EMPLOYEE_NUMBER}')
              THEN try_cast(regexp_extract(p.employee_id, '{_EMPLOYEE_NUMBER}', 1) AS BIGINT)
              END AS employee_number
  FROM rows p
  LEFT JOIN state_map s ON upper(p.state) = s.lookup_key
  LEFT JOIN department_map d ON p.department = d.lookup_key),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source, employee_number
                                 ORDER BY {_VERSION_ORDER}) AS rk
    FROM std WHERE employee_number >= 1)
  WHERE rk = 1),
pairs AS (
  SELECT m.employee_number,
         m.updated_at AS main_updated_at, e.updated_at AS export_updated_at,
         m.employee_name AS main_employee_name, e.employee_name AS export_employee_name,
         m.department AS main_department, e.department AS export_department,
         m.state AS main_state, e.state AS export_state,
         m.salary AS main_salary, e.salary AS export_salary,
         coalesce(m.department <> e.department, false) AS department_differs,
         coalesce(m.state <> e.state, false) AS state_differs,
         coalesce(m.salary <> e.salary, false) AS salary_differs
  FROM (SELECT * FROM newest WHERE source = 'hr_main') m
  JOIN (SELECT * FROM newest WHERE source = 'hr_export') e USING (employee_number))
SELECT * FROM pairs WHERE department_differs OR state_differs OR salary_differs"""

BATCH_RECONCILIATION = """
WITH m AS (
  SELECT batch_id, count(*) AS attempts, lower(arg_max(source_system, attempt)) AS source_system,
         max(CASE WHEN status = 'LANDED' THEN landed_at END) AS landed_at
  FROM raw_batches GROUP BY 1),
a AS (SELECT batch_id, count(*) AS n FROM staff_raw GROUP BY 1),
e AS (SELECT BatchID AS batch_id, count(*) AS n FROM staff_export GROUP BY 1),
ids AS (SELECT batch_id FROM m UNION SELECT batch_id FROM a UNION SELECT batch_id FROM e)
SELECT ids.batch_id, CAST(coalesce(m.attempts, 0) AS BIGINT) AS attempts, m.source_system,
       m.landed_at, CAST(coalesce(a.n, 0) AS BIGINT) AS n_main,
       CAST(coalesce(e.n, 0) AS BIGINT) AS n_export,
       CASE WHEN m.batch_id IS NULL THEN 'ORPHAN' WHEN m.landed_at IS NULL THEN 'NOT_LANDED'
            WHEN coalesce(a.n, 0) + coalesce(e.n, 0) = 0 THEN 'EMPTY' ELSE 'OK' END AS verdict
FROM ids LEFT JOIN m USING (batch_id) LEFT JOIN a USING (batch_id) LEFT JOIN e USING (batch_id)"""

LATE_UPDATES = f"""
WITH p AS ({_prepared(', batch_id')}),
l AS (SELECT batch_id, max(landed_at) AS landed_at FROM raw_batches
      WHERE status = 'LANDED' GROUP BY 1),
r AS (SELECT p.employee_id, p.employee_name, p.updated_at, p.batch_id, l.landed_at
      FROM p JOIN l USING (batch_id) WHERE p.updated_at IS NOT NULL)
SELECT a.employee_id, a.employee_name, a.updated_at, a.batch_id,
       max(b.updated_at) AS newer_updated_at
FROM r a JOIN r b
  ON a.employee_id IS NOT DISTINCT FROM b.employee_id
 AND a.employee_name IS NOT DISTINCT FROM b.employee_name
 AND b.updated_at > a.updated_at AND b.landed_at < a.landed_at
GROUP BY 1, 2, 3, 4"""

_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ("department", "state", "salary", "age", "bonus"))

CLEAN_TABLE_CHANGES = f"""
WITH p AS ({_prepared(', batch_id')}),
l AS (SELECT batch_id, max(landed_at) AS landed_at FROM raw_batches WHERE status = 'LANDED' GROUP BY 1),
b AS (SELECT p.*, l.landed_at FROM p JOIN l USING (batch_id)
      QUALIFY row_number() OVER (PARTITION BY employee_id, employee_name, batch_id
                                 ORDER BY updated_at DESC NULLS LAST, {_TIE_ORDER}) = 1),
w AS (SELECT *, row_number() OVER k AS merge_no,
             max(updated_at) OVER (k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_updated_at
      FROM b WINDOW k AS (PARTITION BY employee_id, employee_name ORDER BY landed_at, batch_id))
SELECT batch_id, landed_at, CASE WHEN merge_no = 1 THEN 'insert' ELSE 'update' END AS change,
       employee_id, employee_name, department, state, salary, age, bonus, updated_at, previous_updated_at
FROM w WHERE merge_no = 1 OR updated_at > previous_updated_at
          OR (updated_at IS NOT NULL AND previous_updated_at IS NULL)"""

WITHDRAW_BATCHES = f"""
WITH p AS ({_prepared(', batch_id')}),
l AS (SELECT batch_id, bool_or(status = 'FAILED') AS withdrawn FROM raw_batches
      GROUP BY 1 HAVING bool_or(status = 'LANDED')),
m AS (SELECT p.*, l.withdrawn FROM p JOIN l USING (batch_id)),
a AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY employee_id, employee_name
                                                 ORDER BY updated_at DESC NULLS LAST, {_TIE_ORDER}) = 1),
b AS (SELECT * FROM m WHERE NOT withdrawn
      QUALIFY row_number() OVER (PARTITION BY employee_id, employee_name
                                 ORDER BY updated_at DESC NULLS LAST, {_TIE_ORDER}) = 1)
SELECT CASE WHEN b.withdrawn IS NULL THEN 'delete' ELSE 'restore' END AS change, a.employee_id, a.employee_name,
       b.department, b.state, b.salary, b.age, b.bonus, b.updated_at
FROM a LEFT JOIN b ON a.employee_id IS NOT DISTINCT FROM b.employee_id AND a.employee_name IS NOT DISTINCT FROM b.employee_name
WHERE b.withdrawn IS NULL OR (a.department, a.state, a.salary, a.age, a.bonus, a.updated_at)
      IS DISTINCT FROM (b.department, b.state, b.salary, b.age, b.bonus, b.updated_at)"""

REMOVED_ROWS_AUDIT = f"""
WITH p AS ({_prepared()}),
f AS ({IQR_FENCES_EXACT}),
o AS (SELECT p.*, """ + " OR ".join(
    f"coalesce({c} < (SELECT lower_fence FROM f WHERE column_name = '{c}') "
    f"OR {c} > (SELECT upper_fence FROM f WHERE column_name = '{c}'), false)"
    for c in ("salary", "age", "bonus")
) + f""" AS outlying FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY outlying, employee_id, employee_name
                                   ORDER BY updated_at DESC NULLS LAST, {_TIE_ORDER}) AS place FROM o)
SELECT {PREPARED_COLUMNS}, CASE WHEN outlying THEN 'outlier' ELSE 'duplicate' END AS reason
FROM r WHERE outlying OR place > 1"""

# --- People ------------------------------------------------------------------------

_PERSON = "try_cast(nullif(regexp_extract(employee_id, '[0-9]+'), '') AS BIGINT)"


def _newest_usable(c: str, usable: str) -> str:
    return (
        f"(array_agg({c} ORDER BY updated_at DESC NULLS LAST, {c} DESC) "
        f"FILTER (WHERE {c} IS NOT NULL AND {usable}))[1] AS {c}"
    )


MERGE_EMPLOYEE_MASTER = f"""
WITH u AS ({UNION_SOURCES}),
r AS ({RECODE_WITH_VALUE_MAPS.replace(_prepared(), "SELECT * FROM u").replace("SELECT p.employee_id", "SELECT p.source, p.employee_id")})
SELECT {_PERSON} AS person_id,
       {_newest_usable('employee_name', "length(trim(employee_name, ' ')) >= 2")},
       {_newest_usable('department', "department <> ''")},
       {_newest_usable('state', "state <> ''")},
       {_newest_usable('salary', "salary BETWEEN 1000 AND 500000")},
       {_newest_usable('age', "age BETWEEN 18 AND 70")},
       {_newest_usable('bonus', "bonus BETWEEN 0 AND 200000")},
       count_if(source = 'hr_main')::BIGINT AS n_main, count_if(source = 'hr_export')::BIGINT AS n_export,
       max(updated_at) AS last_updated_at
FROM r WHERE {_PERSON} > 0 GROUP BY 1"""

_TRACKED = ("department", "state", "salary", "age", "bonus")

EMPLOYEE_HISTORY = f"""
WITH r AS ({RECODE_WITH_VALUE_MAPS}),
d AS (SELECT {_PERSON} AS person_id, updated_at, {', '.join(_TRACKED)} FROM r
      WHERE {_PERSON} > 0 AND updated_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY person_id, updated_at ORDER BY {_TIE_ORDER}) = 1),
k AS (SELECT person_id, updated_at, {', '.join(f'last_value({c} IGNORE NULLS) OVER w AS {c}' for c in _TRACKED)}
      FROM d WINDOW w AS (PARTITION BY person_id ORDER BY updated_at ROWS UNBOUNDED PRECEDING)),
v AS (SELECT * FROM k
      WINDOW w AS (PARTITION BY person_id ORDER BY updated_at)
      QUALIFY row_number() OVER w = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in _TRACKED)}),
n AS (SELECT *, lead(updated_at) OVER (PARTITION BY person_id ORDER BY updated_at) AS valid_to FROM v)
SELECT person_id, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current, {', '.join(_TRACKED)} FROM n"""

MONTHLY_HEADCOUNT = f"""
WITH h AS (SELECT *, date_trunc('month', make_timestamp(epoch_us(valid_from))) AS began FROM ({EMPLOYEE_HISTORY})),
m AS (SELECT unnest(generate_series(min(began), max(began), INTERVAL 1 MONTH)) AS month FROM h),
e AS (SELECT m.month, h.person_id, h.department, h.salary FROM m JOIN h ON h.began <= m.month
      QUALIFY row_number() OVER (PARTITION BY m.month, h.person_id ORDER BY h.valid_from DESC) = 1),
c AS (SELECT *, lag(month) OVER w IS NULL AS joins, lag(department) OVER w AS came_from
      FROM e WINDOW w AS (PARTITION BY person_id ORDER BY month)),
a AS (SELECT month, department, 1 AS here, coalesce(salary, 0) AS pay, joins::INT AS joined,
             (NOT joins AND department IS DISTINCT FROM came_from)::INT AS moved_in, 0 AS moved_out FROM c
      UNION ALL SELECT month, came_from, 0, 0, 0, 0, 1 FROM c WHERE NOT joins AND department IS DISTINCT FROM came_from)
SELECT month::DATE AS month, department, sum(here)::BIGINT AS headcount, sum(pay) AS payroll,
       sum(joined)::BIGINT AS joined, sum(moved_in)::BIGINT AS moved_in, sum(moved_out)::BIGINT AS moved_out
FROM a GROUP BY 1, 2"""

_LANDED_RECODED = RECODE_WITH_VALUE_MAPS.replace(_prepared(), _prepared(", batch_id")).replace("SELECT p.employee_id", "SELECT p.batch_id, p.employee_id")

MONTHLY_RESTATEMENTS = f"""
WITH l AS (SELECT batch_id, max(landed_at) AS landed_at FROM raw_batches WHERE status = 'LANDED' GROUP BY 1),
r AS (SELECT {_PERSON} AS person_id, c.* EXCLUDE (employee_id), date_trunc('month', make_timestamp(epoch_us(updated_at))) AS dated,
             date_trunc('month', make_timestamp(epoch_us(landed_at))) AS landed
      FROM ({_LANDED_RECODED}) c JOIN l USING (batch_id) WHERE {_PERSON} > 0 AND updated_at IS NOT NULL),
m AS (SELECT unnest(generate_series(min(dated), max(dated), INTERVAL 1 MONTH)) AS month FROM r),
e AS (SELECT month, report, r.* FROM m, r, (VALUES ('first'), ('final')) t(report)
      WHERE dated <= month AND (report = 'final' OR landed <= month)
      QUALIFY row_number() OVER (PARTITION BY month, report, person_id, updated_at ORDER BY {_TIE_ORDER}) = 1),
s AS (SELECT month, report, person_id, arg_max(department, updated_at) AS department, arg_max(salary, updated_at) AS salary
      FROM e GROUP BY 1, 2, 3),
b AS (SELECT coalesce(a.month, z.month) AS month, CASE WHEN a.month IS NULL THEN z.department ELSE a.department END AS department,
             a.month IS NOT NULL AS early, z.month IS NOT NULL AS late, a.salary AS paid, z.salary AS pays
      FROM (FROM s WHERE report = 'first') a FULL JOIN (FROM s WHERE report = 'final') z
        ON a.month = z.month AND a.person_id = z.person_id AND a.department IS NOT DISTINCT FROM z.department)
SELECT month::DATE AS month, department, count_if(early)::BIGINT AS first_headcount, coalesce(sum(paid::DECIMAL(38, 6)), 0)::DOUBLE AS first_payroll,
       count_if(late)::BIGINT AS final_headcount, coalesce(sum(pays::DECIMAL(38, 6)), 0)::DOUBLE AS final_payroll,
       count_if(NOT early OR NOT late OR paid IS DISTINCT FROM pays)::BIGINT AS restated
FROM b GROUP BY 1, 2"""

#: The words of a name in order; a space parts words, so it can join them again.
_NAME = r"array_to_string(list_sort(string_split(trim(regexp_replace(upper(employee_name), '[\t-\r\x{85}\p{Z},]+', ' ', 'g')), ' ')), ' ')"

LINK_UNIDENTIFIED_ROWS = f"""
WITH u AS ({UNION_SOURCES}),
r AS ({RECODE_WITH_VALUE_MAPS.replace(_prepared(), "SELECT * FROM u").replace("SELECT p.employee_id", "SELECT p.source, p.batch_id, p.employee_id")}),
n AS (SELECT row_number() OVER () AS i, *, CASE WHEN {_PERSON} > 0 THEN {_PERSON} END AS person, nullif({_NAME}, '') AS name FROM r),
g AS (SELECT a.i, k.person, {' + '.join(f'coalesce(bool_or(k.{c} = a.{c}), false)::INT' for c in _TRACKED)} AS n
      FROM n a JOIN n k USING (name) WHERE a.person IS NULL AND k.person IS NOT NULL GROUP BY 1, 2),
b AS (SELECT i, max(n) AS n, count_if(n >= 3) AS reaching, arg_max(person, n) AS found FROM g GROUP BY 1)
SELECT source, employee_id, employee_name, department, state, salary, age, bonus, updated_at, batch_id,
       CASE WHEN reaching = 1 THEN found END AS person_id, coalesce(b.n, 0)::INT AS n_agreeing,
       CASE WHEN reaching = 1 THEN 'linked' WHEN reaching > 1 THEN 'ambiguous' ELSE 'unmatched' END AS outcome
FROM n LEFT JOIN b USING (i) WHERE person IS NULL"""

RELEASE_PAY_DATA = f"""
WITH c AS (SELECT department, state, {_AGE_GROUP} AS age_group, {_tier(_TOTAL)} AS compensation_tier
           FROM ({EMPLOYEE_HISTORY}) WHERE is_current),
one AS (SELECT *, count(*) OVER (PARTITION BY department, state, age_group) AS n FROM c),
two AS (SELECT department, '*' AS state, age_group, compensation_tier,
               count(*) OVER (PARTITION BY department, age_group) AS n FROM one WHERE n < 5),
three AS (SELECT '*' AS department, '*' AS state, age_group, compensation_tier,
                 count(*) OVER (PARTITION BY age_group) AS n FROM two WHERE n < 5)
SELECT * EXCLUDE (n) FROM (FROM one UNION ALL FROM two UNION ALL FROM three) WHERE n >= 5"""

# --- Streaming results -------------------------------------------------------------

STREAM_CLEAN_ROWS = f"""
SELECT {PREPARED_COLUMNS}, dq_age_ok, dq_salary_ok, dq_bonus_ok, dq_employee_id_ok,
       dq_name_ok, dq_status, dq_score, {_TOTAL} AS total_compensation,
       {_BONUS_PCT} AS bonus_percentage, {_AGE_GROUP} AS age_group,
       {_tier(_TOTAL)} AS compensation_tier, batch_id
FROM (WITH prepared AS ({_prepared(', batch_id')}),
      flagged AS (SELECT {PREPARED_COLUMNS}, batch_id, {_FLAGS} FROM prepared)
      SELECT *, {_STATUS_ANY} AS dq_status, {_SCORE} AS dq_score FROM flagged)"""

STREAM_CONFIRMED_ROWS = f"""
FROM ({STREAM_CLEAN_ROWS}) WHERE batch_id IN (SELECT batch_id FROM raw_batches WHERE status = 'LANDED')"""

STREAM_DQ_COUNTS = DQ_SUMMARY
