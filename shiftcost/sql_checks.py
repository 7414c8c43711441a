"""Result-stating SQL for the jobs, written independently of the DataFrame code.

Each constant states in plain SQL (portable to DuckDB and Spark SQL, over
views named like the input tables) what one query returns. The tests run
both and compare; the SQL uses windows where the library uses aggregations
and joins, so the two share no recipe.
"""


import datetime as _dt

# Parameters the registered jobs run with (see ``shiftcost.catalog``).
AS_OF = "2024-10-20 09:30:00"
CUTOFF = (_dt.datetime.fromisoformat(AS_OF) - _dt.timedelta(days=1)).date().isoformat()
BACKFILL_DAYS = ["2024-10-18", "2024-10-19", "2024-10-20", "2024-10-21"]
EXPORT_DAY = "2024-10-20"


def clock_sql(col: str) -> str:
    """Seconds since midnight of a valid ``H:mm:ss``/``HH:mm:ss`` punch, else NULL."""
    t = f"trim({col})"
    pat = "'^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$'"
    return (f"CASE WHEN regexp_matches({t}, {pat}) THEN "
            f"CAST(split_part({t}, ':', 1) AS BIGINT) * 3600 + CAST(split_part({t}, ':', 2) AS BIGINT) * 60 "
            f"+ CAST(split_part({t}, ':', 3) AS BIGINT) END")


def state_sql(col: str) -> str:
    pat = "'^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$'"
    return (f"CASE WHEN {col} IS NULL OR trim({col}) = '' THEN 'missing' "
            f"WHEN regexp_matches(trim({col}), {pat}) THEN 'valid' ELSE 'unreadable' END")


TS_COLS = "timesheet_id, employee_id, date, checkin, checkout, recorded_at, source, note"

# Drop-one deduplication: per (employee_id, date) group of two or more rows,
# remove the first open record, else the first repeated punch pair.
def kept_exact_cte(source: str = "timesheets", p: str = "") -> str:
    """CTE ``{p}kept_exact``: drop-one deduplication of ``source``."""
    return f"""
{p}kx_t AS (
  SELECT *, count(*) OVER (PARTITION BY employee_id, date) AS g_n,
         min(CASE WHEN checkout IS NULL OR trim(checkout) = '' THEN timesheet_id END)
           OVER (PARTITION BY employee_id, date) AS g_open,
         row_number() OVER (PARTITION BY employee_id, date, checkin, checkout ORDER BY timesheet_id) AS g_copy
  FROM {source}),
{p}kx_v AS (
  SELECT *, min(CASE WHEN g_copy > 1 THEN timesheet_id END) OVER (PARTITION BY employee_id, date) AS g_rep,
         row_number() OVER (PARTITION BY employee_id, date, timesheet_id ORDER BY timesheet_id) AS g_dup
  FROM {p}kx_t),
{p}kept_exact AS (
  SELECT {TS_COLS} FROM {p}kx_v
  WHERE NOT coalesce(employee_id IS NOT NULL AND g_n > 1 AND g_dup = 1
                      AND timesheet_id = coalesce(g_open, g_rep), false))"""


KEPT_EXACT_CTE = kept_exact_cte()

KEPT_FIRST_CTE = f"""
kf_t AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id, date ORDER BY timesheet_id) AS g_rn FROM timesheets),
kept_first AS (SELECT {TS_COLS} FROM kf_t WHERE g_rn = 1)"""


def repaired_cte(name: str, source: str) -> str:
    """Repaired punches of ``source`` rows as CTE ``name`` (with ``ci_s``, ``co_s``, ``secs``)."""
    ci, co = clock_sql("checkin"), clock_sql("checkout")
    ci_state, co_state = state_sql("checkin"), state_sql("checkout")
    return f"""
{name}_a AS (
  SELECT *, {ci} AS ci_r, {co} AS co_r, {ci_state} AS ci_st, {co_state} AS co_st FROM {source}),
{name}_b AS (
  SELECT *,
    CASE WHEN ci_st = 'missing' AND co_st = 'valid' THEN (CASE WHEN co_r <= 32400 THEN 0 ELSE 32400 END)
         ELSE ci_r END AS ci_f,
    CASE WHEN co_st = 'missing' AND ci_st = 'valid' THEN (CASE WHEN ci_r <= 43200 THEN 64800 ELSE 115200 END)
         ELSE co_r END AS co_f,
    CASE WHEN co_st = 'missing' AND ci_st = 'valid' THEN 'checkout'
         WHEN ci_st = 'missing' AND co_st = 'valid' THEN 'checkin' END AS filled
  FROM {name}_a),
{name} AS (
  SELECT *, ci_f AS ci_s, CASE WHEN co_f < ci_f THEN co_f + 86400 ELSE co_f END AS co_s,
         coalesce(co_f < ci_f, false) AS rolled,
         (CASE WHEN co_f < ci_f THEN co_f + 86400 ELSE co_f END) - ci_f AS secs,
         CAST(year(date) AS INTEGER) AS yr, CAST(month(date) AS INTEGER) AS mo
  FROM {name}_b)"""


SHIFTS_EXACT_CTES = KEPT_EXACT_CTE + "," + repaired_cte("sx", "kept_exact")
SHIFTS_HOURLY_CTES = KEPT_FIRST_CTE + "," + repaired_cte("sh", "kept_first")


def exact_report_ctes(employees: str = "employees", shifts: str = "sx", p: str = "") -> str:
    """CTE ``{p}report_exact`` over repaired ``shifts`` rows joined to the roster view ``employees``."""
    return f"""
{p}rx_j AS (
  SELECT s.yr, s.mo, e.branch_id, e.salary, s.secs
  FROM {shifts} s JOIN {employees} e ON s.employee_id = e.employe_id
  WHERE e.branch_id IS NOT NULL AND e.salary IS NOT NULL),
{p}rx_s AS (
  SELECT yr, mo, branch_id, salary, coalesce(sum(secs), 0) AS secs FROM {p}rx_j GROUP BY yr, mo, branch_id, salary),
{p}report_exact AS (
  SELECT yr AS year, mo AS month, branch_id,
         CAST(sum(secs) AS DOUBLE) / 3600.0 AS hours_diff,
         CAST(sum(salary) AS BIGINT) AS salary,
         CASE WHEN sum(secs) = 0 THEN 0.0
              ELSE CAST(sum(salary) AS DOUBLE) / (CAST(sum(secs) AS DOUBLE) / 3600.0) END AS salary_per_hour
  FROM {p}rx_s GROUP BY yr, mo, branch_id)"""


def exact_report_over(source: str, p: str, employees: str = "employees") -> str:
    """CTEs ending in ``{p}report_exact``: the full exact report over the rows of ``source``."""
    return (kept_exact_cte(source, p) + "," + repaired_cte(f"{p}sx", f"{p}kept_exact") + ","
            + exact_report_ctes(employees, f"{p}sx", p))


LATEST_EMPLOYEES_CTE = """
le_t AS (
  SELECT *, row_number() OVER (PARTITION BY employe_id ORDER BY updated_at DESC) AS le_rn,
         count(DISTINCT updated_at) OVER (PARTITION BY employe_id) AS versions
  FROM employees),
latest_employees AS (
  SELECT employe_id, branch_id, salary, full_name, position, hired_on, updated_at, versions
  FROM le_t WHERE le_rn = 1)"""

REPORT_EXACT_CTES = SHIFTS_EXACT_CTES + "," + exact_report_ctes()

HOURLY_REPORT_CTES = SHIFTS_HOURLY_CTES + """,
rh_j AS (
  SELECT s.yr, s.mo, e.branch_id, e.salary, floor(s.co_s / 3600) - floor(s.ci_s / 3600) AS h
  FROM sh s LEFT JOIN employees e ON s.employee_id = e.employe_id),
rh_s AS (SELECT yr, mo, branch_id, salary, sum(h) AS total_hours FROM rh_j GROUP BY yr, mo, branch_id, salary),
report_hourly AS (
  SELECT yr AS year, mo AS month, branch_id,
         CASE WHEN sum(total_hours) <> 0
              THEN CAST(sum(salary) AS DOUBLE) / CAST(sum(total_hours) AS DOUBLE) END AS salary_per_hour
  FROM rh_s GROUP BY yr, mo, branch_id)"""

MONTHLY_COST_EXACT_SQL = f"WITH {REPORT_EXACT_CTES}\nSELECT * FROM report_exact"

MONTHLY_COST_HOURLY_SQL = f"WITH {HOURLY_REPORT_CTES}\nSELECT * FROM report_hourly"

DEDUP_DROP_ONE_SQL = f"WITH {KEPT_EXACT_CTE}\nSELECT * FROM kept_exact"

DEDUP_KEEP_FIRST_SQL = f"""WITH {KEPT_FIRST_CTE}
SELECT employee_id, date, timesheet_id, checkin, checkout, recorded_at, source, note FROM kept_first"""

SHIFT_HOURS_EXACT_SQL = f"""WITH {SHIFTS_EXACT_CTES}
SELECT timesheet_id, employee_id, date, yr AS year, mo AS month, ci_s AS checkin_s, co_s AS checkout_s,
       CAST(secs AS DOUBLE) / 3600.0 AS hours
FROM sx"""

SHIFT_HOURS_HOURLY_SQL = f"""WITH {SHIFTS_HOURLY_CTES}
SELECT employee_id, date, timesheet_id, yr AS year, mo AS month, ci_s AS checkin_s, co_s AS checkout_s,
       CAST(floor(co_s / 3600) - floor(ci_s / 3600) AS BIGINT) AS hours
FROM sh"""


REPORT_COLS = "year, month, branch_id, hours_diff, salary, salary_per_hour"

RECENT_ROWS_SQL = f"SELECT * FROM timesheets WHERE date > DATE '{CUTOFF}'"

CLOCK_SECONDS_SQL = f"""
SELECT timesheet_id, employee_id, date, {clock_sql('checkin')} AS checkin_s, {clock_sql('checkout')} AS checkout_s,
       {state_sql('checkin')} AS checkin_state, {state_sql('checkout')} AS checkout_state
FROM timesheets"""

DUPLICATE_ROWS_SQL = f"""
SELECT * FROM (SELECT {TS_COLS}, count(*) OVER (PARTITION BY employee_id, date) AS group_rows FROM timesheets) t
WHERE group_rows > 1"""

DUPLICATE_GROUP_SUMMARY_SQL = f"""WITH {KEPT_EXACT_CTE},
g AS (
  SELECT employee_id, date, count(*) AS rows, count(DISTINCT timesheet_id) AS distinct_ids,
         sum(CASE WHEN checkout IS NULL OR trim(checkout) = '' THEN 1 ELSE 0 END) AS open_rows
  FROM timesheets GROUP BY employee_id, date HAVING count(*) > 1),
k AS (SELECT employee_id, date, count(*) AS kept FROM kept_exact GROUP BY employee_id, date)
SELECT g.employee_id, g.date, g.rows, g.distinct_ids, CAST(g.open_rows AS BIGINT) AS open_rows,
       CAST(coalesce(k.kept, 0) AS BIGINT) AS exact_kept, CAST(1 AS BIGINT) AS hourly_kept
FROM g LEFT JOIN k ON g.employee_id IS NOT DISTINCT FROM k.employee_id AND g.date = k.date"""


def _same_all(cols: list[str]) -> str:
    return " AND ".join(f"(count(DISTINCT {c}) <= 1 AND (count({c}) = 0 OR count({c}) = count(*)))" for c in cols)


REDELIVERED_RECORDS_SQL = f"""
SELECT timesheet_id, count(*) AS copies,
       {_same_all(['employee_id', 'date', 'checkin', 'checkout', 'recorded_at', 'source', 'note'])} AS identical,
       min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded
FROM timesheets GROUP BY timesheet_id HAVING count(*) > 1"""

PUNCH_TIMESTAMPS_SQL = f"""WITH {SHIFTS_HOURLY_CTES}
SELECT employee_id, date, timesheet_id,
       CAST(date AS TIMESTAMP) + to_seconds(ci_s) AS checkin_at,
       CAST(date AS TIMESTAMP) + to_seconds(co_s) AS checkout_at
FROM sh"""

OVERNIGHT_SHIFTS_SQL = f"""WITH {SHIFTS_EXACT_CTES}
SELECT timesheet_id, employee_id, date, checkin, checkout, CAST(secs AS DOUBLE) / 3600.0 AS hours
FROM sx WHERE ci_st = 'valid' AND co_st = 'valid' AND co_r < ci_r"""

IMPUTED_PUNCHES_SQL = f"""WITH {SHIFTS_EXACT_CTES}
SELECT timesheet_id, employee_id, date, filled,
       CASE WHEN filled = 'checkin' THEN ci_s ELSE co_s END AS filled_s,
       CASE WHEN filled = 'checkin' THEN co_r ELSE ci_r END AS other_s,
       CAST(secs AS DOUBLE) / 3600.0 AS hours
FROM sx WHERE filled IS NOT NULL"""

JOIN_EMPLOYEES_SQL = f"""WITH {SHIFTS_EXACT_CTES}
SELECT s.timesheet_id, s.employee_id, s.date, s.yr AS year, s.mo AS month, CAST(s.secs AS DOUBLE) / 3600.0 AS hours,
       e.branch_id, e.salary, e.employe_id IS NOT NULL AS matched
FROM sx s LEFT JOIN employees e ON s.employee_id = e.employe_id"""

LATEST_EMPLOYEE_VERSION_SQL = f"WITH {LATEST_EMPLOYEES_CTE}\nSELECT * FROM latest_employees"

EMPLOYEE_VALIDATION_SQL = """
WITH v AS (
  SELECT e.employe_id, count(*) AS rows, count(DISTINCT e.updated_at) AS versions,
         count(DISTINCT e.salary) AS salaries,
         max(CASE WHEN e.salary IS NULL THEN 1 ELSE 0 END) = 1 AS null_salary,
         max(CASE WHEN e.branch_id IS NULL THEN 1 ELSE 0 END) = 1 AS null_branch,
         max(CASE WHEN e.branch_id IS NOT NULL AND b.branch_id IS NULL THEN 1 ELSE 0 END) = 1 AS unknown_branch
  FROM employees e LEFT JOIN branches b ON e.branch_id = b.branch_id
  GROUP BY e.employe_id)
SELECT * FROM v WHERE rows > 1 OR null_salary OR null_branch OR unknown_branch"""

EMPLOYEES_WITHOUT_SHIFTS_SQL = f"""WITH {LATEST_EMPLOYEES_CTE}
SELECT employe_id, branch_id, salary, hired_on FROM latest_employees l
WHERE NOT EXISTS (SELECT 1 FROM timesheets t WHERE t.employee_id = l.employe_id)"""

PUNCH_VALIDATION_SQL = f"""
WITH s AS (SELECT timesheet_id, employee_id, date, checkin, checkout,
                  {state_sql('checkin')} AS checkin_state, {state_sql('checkout')} AS checkout_state
           FROM timesheets)
SELECT *, CASE WHEN checkin_state = 'unreadable' AND checkout_state = 'unreadable' THEN 'both'
               WHEN checkin_state = 'unreadable' THEN 'checkin' ELSE 'checkout' END AS problem
FROM s WHERE checkin_state = 'unreadable' OR checkout_state = 'unreadable'"""

QUALITY_COUNTS_SQL = f"""WITH {REPORT_EXACT_CTES}
SELECT (SELECT count(*) FROM timesheets) AS rows_in,
       (SELECT count(*) - count(DISTINCT timesheet_id) FROM timesheets) AS redelivered,
       (SELECT count(*) FROM timesheets) - (SELECT count(*) FROM sx) AS dedup_removed,
       (SELECT count(*) FROM sx WHERE ci_st = 'unreadable') AS unreadable_checkin,
       (SELECT count(*) FROM sx WHERE co_st = 'unreadable') AS unreadable_checkout,
       (SELECT count(*) FROM sx WHERE filled = 'checkin') AS imputed_checkin,
       (SELECT count(*) FROM sx WHERE filled = 'checkout') AS imputed_checkout,
       (SELECT count(*) FROM sx WHERE secs IS NULL) AS null_hours,
       (SELECT count(*) FROM sx WHERE rolled) AS rolled_overnight,
       (SELECT count(*) FROM sx WHERE employee_id IS NULL
           OR employee_id NOT IN (SELECT employe_id FROM employees)) AS unmatched,
       (SELECT count(*) FROM report_exact) AS report_rows"""

ORPHAN_TIMESHEETS_SQL = """
SELECT employee_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS records, min(date) AS first_date, max(date) AS last_date
FROM timesheets t
WHERE employee_id IS NULL OR NOT EXISTS (SELECT 1 FROM employees e WHERE e.employe_id = t.employee_id)
GROUP BY 1, 2, 3"""

OPEN_SHIFT_REPORT_SQL = f"""WITH {LATEST_EMPLOYEES_CTE},
s AS (SELECT date, employee_id, {state_sql('checkin')} AS ci, {state_sql('checkout')} AS co FROM timesheets)
SELECT CAST(year(s.date) AS INTEGER) AS year, CAST(month(s.date) AS INTEGER) AS month, l.branch_id,
       count(*) AS records,
       CAST(sum(CASE WHEN ci = 'missing' THEN 1 ELSE 0 END) AS BIGINT) AS no_checkin,
       CAST(sum(CASE WHEN co = 'missing' THEN 1 ELSE 0 END) AS BIGINT) AS no_checkout,
       CAST(sum(CASE WHEN ci = 'missing' AND co = 'missing' THEN 1 ELSE 0 END) AS BIGINT) AS no_punch,
       CAST(sum(CASE WHEN ci = 'unreadable' OR co = 'unreadable' THEN 1 ELSE 0 END) AS BIGINT) AS unreadable
FROM s LEFT JOIN latest_employees l ON s.employee_id = l.employe_id
GROUP BY 1, 2, 3"""

LATE_RECORDS_SQL = """
SELECT timesheet_id, employee_id, date, recorded_at, source, lateness_days FROM (
  SELECT *, CAST(date_diff('day', date, CAST(recorded_at AS DATE)) AS INTEGER) AS lateness_days,
         row_number() OVER (PARTITION BY timesheet_id ORDER BY recorded_at) AS rn
  FROM timesheets WHERE recorded_at >= CAST(date + INTERVAL 2 DAY AS TIMESTAMP)) t
WHERE rn = 1"""

BADGE_CONCENTRATION_SQL = """
WITH d AS (SELECT employee_id, date, count(*) AS n FROM timesheets WHERE employee_id IS NOT NULL GROUP BY 1, 2)
SELECT employee_id, CAST(sum(n) AS BIGINT) AS records,
       CAST(sum(n) AS DOUBLE) / (SELECT count(*) FROM timesheets) AS share,
       count(*) AS days, max(n) AS busiest_day_records
FROM d GROUP BY employee_id"""

EMPLOYEE_MONTH_HOURS_SQL = f"""WITH {SHIFTS_EXACT_CTES}
SELECT employee_id, yr AS year, mo AS month, count(*) AS records, count(DISTINCT date) AS days,
       CAST(coalesce(sum(secs), 0) AS DOUBLE) / 3600.0 AS hours,
       CAST(sum(CASE WHEN secs IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_hour_records
FROM sx WHERE employee_id IS NOT NULL GROUP BY 1, 2, 3"""

DAILY_HOURS_BY_EMPLOYEE_SQL = f"""WITH {SHIFTS_EXACT_CTES}
SELECT employee_id, date, count(*) AS records, CAST(coalesce(sum(secs), 0) AS DOUBLE) / 3600.0 AS hours,
       min(ci_s) AS first_checkin_s, max(co_s) AS last_checkout_s
FROM sx WHERE employee_id IS NOT NULL GROUP BY 1, 2"""

_JOINED_MATCHED = """
j AS (SELECT s.yr, s.mo, s.employee_id, s.secs, s.filled, e.branch_id, e.salary
      FROM sx s JOIN employees e ON s.employee_id = e.employe_id)"""

BRANCH_MONTH_HEADCOUNT_SQL = f"""WITH {SHIFTS_EXACT_CTES},{_JOINED_MATCHED}
SELECT yr AS year, mo AS month, branch_id, count(DISTINCT employee_id) AS employees,
       count(DISTINCT CASE WHEN salary IS NOT NULL THEN employee_id END) AS with_salary,
       count(DISTINCT salary) AS distinct_salaries
FROM j WHERE branch_id IS NOT NULL GROUP BY 1, 2, 3"""

SALARY_OVERLAP_AUDIT_SQL = f"""WITH {SHIFTS_EXACT_CTES},{_JOINED_MATCHED},
p AS (SELECT DISTINCT yr, mo, branch_id, employee_id, salary FROM j
      WHERE branch_id IS NOT NULL AND salary IS NOT NULL),
lv AS (SELECT yr, mo, branch_id, salary, count(*) AS holders FROM p GROUP BY 1, 2, 3, 4),
r AS (SELECT yr AS year, mo AS month, branch_id, CAST(sum(salary) AS BIGINT) AS report_salary,
             CAST(sum(salary * holders) AS BIGINT) AS per_employee_salary,
             CAST(sum(CASE WHEN holders >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS shared_levels
      FROM lv GROUP BY 1, 2, 3)
SELECT year, month, branch_id, report_salary, per_employee_salary,
       per_employee_salary - report_salary AS shortfall, shared_levels
FROM r WHERE per_employee_salary <> report_salary"""

IMPUTATION_IMPACT_SQL = f"""WITH {SHIFTS_EXACT_CTES},{_JOINED_MATCHED},
a AS (SELECT yr AS year, mo AS month, branch_id,
             coalesce(sum(CASE WHEN filled IS NULL THEN secs END), 0) AS rs,
             coalesce(sum(CASE WHEN filled IS NOT NULL THEN secs END), 0) AS isec,
             CAST(sum(CASE WHEN filled IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS imputed_rows,
             CAST(sum(CASE WHEN secs IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_hour_rows
      FROM j WHERE branch_id IS NOT NULL AND salary IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, month, branch_id, CAST(rs AS DOUBLE) / 3600.0 AS recorded_hours,
       CAST(isec AS DOUBLE) / 3600.0 AS imputed_hours, imputed_rows, null_hour_rows,
       CASE WHEN rs + isec <> 0 THEN CAST(isec AS DOUBLE) / CAST(rs + isec AS DOUBLE) END AS imputed_share
FROM a"""

MAIN_TABLE_DUPLICATE_KEYS_SQL = """
SELECT year, month, branch_id, count(*) AS copies,
       count(DISTINCT CAST(hours_diff AS VARCHAR) || '|' || CAST(salary AS VARCHAR) || '|'
                      || CAST(salary_per_hour AS VARCHAR)) AS distinct_versions,
       min(hours_diff) AS min_hours, max(hours_diff) AS max_hours
FROM branch_month_costs GROUP BY year, month, branch_id HAVING count(*) > 1"""

MAIN_TABLE_DRIFT_SQL = f"""WITH {REPORT_EXACT_CTES},
m AS (
  SELECT m.year, m.month, m.branch_id, count(*) AS stored_rows, max(m.hours_diff) AS stored_hours,
         sum(CASE WHEN r.year IS NOT NULL
                   AND abs(m.hours_diff - r.hours_diff) <= 1e-9 * greatest(abs(m.hours_diff), abs(r.hours_diff))
                   AND m.salary = r.salary
                   AND abs(m.salary_per_hour - r.salary_per_hour)
                       <= 1e-9 * greatest(abs(m.salary_per_hour), abs(r.salary_per_hour))
                  THEN 0 ELSE 1 END) AS differ
  FROM branch_month_costs m LEFT JOIN report_exact r
    ON m.year = r.year AND m.month = r.month AND m.branch_id = r.branch_id
  GROUP BY 1, 2, 3)
SELECT coalesce(m.year, r.year) AS year, coalesce(m.month, r.month) AS month,
       coalesce(m.branch_id, r.branch_id) AS branch_id, coalesce(m.stored_rows, 0) AS stored_rows,
       m.stored_hours, r.hours_diff AS new_hours,
       CASE WHEN m.year IS NULL THEN 'missing_in_main' WHEN r.year IS NULL THEN 'missing_in_report'
            WHEN m.differ = 0 THEN 'same' ELSE 'changed' END AS status
FROM m FULL OUTER JOIN report_exact r ON m.year = r.year AND m.month = r.month AND m.branch_id = r.branch_id"""

PROFILE_COMPARISON_SQL = f"""WITH {REPORT_EXACT_CTES},{HOURLY_REPORT_CTES}
SELECT coalesce(e.year, h.year) AS year, coalesce(e.month, h.month) AS month,
       coalesce(e.branch_id, h.branch_id) AS branch_id, e.salary_per_hour AS exact_ratio,
       h.salary_per_hour AS hourly_ratio,
       CASE WHEN e.salary_per_hour <> 0
            THEN (h.salary_per_hour - e.salary_per_hour) / e.salary_per_hour END AS rel_gap,
       e.year IS NOT NULL AND h.year IS NOT NULL AS in_both
FROM report_exact e FULL OUTER JOIN report_hourly h
  ON e.year = h.year AND e.month = h.month AND e.branch_id = h.branch_id"""

COST_ROLLUP_SQL = f"""WITH {REPORT_EXACT_CTES},
r AS (SELECT x.*, b.region FROM report_exact x LEFT JOIN branches b ON x.branch_id = b.branch_id),
g AS (
  SELECT 'branch_month' AS grain, year, month, branch_id, CAST(NULL AS VARCHAR) AS region, hours_diff, salary FROM r
  UNION ALL
  SELECT 'branch_year', year, NULL, branch_id, NULL, sum(hours_diff), sum(salary) FROM r GROUP BY year, branch_id
  UNION ALL
  SELECT 'region_year', year, NULL, NULL, region, sum(hours_diff), sum(salary) FROM r GROUP BY year, region
  UNION ALL
  SELECT 'year', year, NULL, NULL, NULL, sum(hours_diff), sum(salary) FROM r GROUP BY year)
SELECT grain, year, CAST(month AS INTEGER) AS month, CAST(branch_id AS BIGINT) AS branch_id, region, hours_diff,
       CAST(salary AS BIGINT) AS salary,
       CASE WHEN hours_diff = 0 THEN 0.0 ELSE salary / hours_diff END AS salary_per_hour
FROM g"""

BRANCH_COST_TREND_SQL = f"""WITH {REPORT_EXACT_CTES}
SELECT c.year, c.month, c.branch_id, c.salary_per_hour, p.salary_per_hour AS prev_ratio,
       c.salary_per_hour - p.salary_per_hour AS change,
       CASE WHEN p.salary_per_hour <> 0
            THEN (c.salary_per_hour - p.salary_per_hour) / p.salary_per_hour END AS pct_change
FROM report_exact c LEFT JOIN report_exact p
  ON p.branch_id = c.branch_id AND p.year * 12 + p.month = c.year * 12 + c.month - 1"""

TOP_BRANCHES_BY_COST_PER_HOUR_SQL = f"""WITH {REPORT_EXACT_CTES},
t AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                                        ORDER BY salary_per_hour DESC, branch_id) AS INTEGER) AS rank
      FROM report_exact)
SELECT year, month, rank, branch_id, salary_per_hour, hours_diff FROM t WHERE rank <= 3"""

WORK_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT employee_id, date FROM timesheets WHERE employee_id IS NOT NULL),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY date) AS INTEGER) AS run FROM d)
SELECT employee_id, min(date) AS streak_start, max(date) AS streak_end, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY employee_id, run"""

HEAVY_HITTER_BADGES_SQL = """
SELECT employee_id, count(*) AS est_records FROM timesheets WHERE employee_id IS NOT NULL
GROUP BY employee_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM timesheets)"""

MONTHLY_COST_CURRENT_ROSTER_SQL = f"""WITH {LATEST_EMPLOYEES_CTE},{SHIFTS_EXACT_CTES},
{exact_report_ctes('latest_employees')}
SELECT * FROM report_exact"""

HOURS_BY_SALARY_SQL = f"""WITH {REPORT_EXACT_CTES}
SELECT yr AS year, mo AS month, branch_id, salary, CAST(secs AS DOUBLE) / 3600.0 AS hours FROM rx_s"""

TABLE_SCAN_SQL = "SELECT * FROM timesheets"

CSV_SCAN_SQL = "SELECT timesheet_id, employee_id, date, checkin, checkout FROM timesheets"

# Loads over a copy of branch_month_costs ------------------------------------

_RECENT_BATCH = (f"recent AS (SELECT * FROM timesheets WHERE date > DATE '{CUTOFF}'),"
                 + exact_report_over("recent", "b_"))


def _replaced(batch: str) -> str:
    return f"""
SELECT {REPORT_COLS} FROM branch_month_costs m
WHERE NOT EXISTS (SELECT 1 FROM {batch} b WHERE b.year = m.year AND b.month = m.month AND b.branch_id = m.branch_id)
UNION ALL
SELECT {REPORT_COLS} FROM {batch}"""


OVERWRITE_TABLE_SQL = MONTHLY_COST_EXACT_SQL

APPEND_ROWS_SQL = f"""WITH {_RECENT_BATCH}
SELECT {REPORT_COLS} FROM branch_month_costs UNION ALL SELECT {REPORT_COLS} FROM b_report_exact"""

DELETE_MATCHING_KEYS_SQL = f"""WITH {_RECENT_BATCH}
SELECT {REPORT_COLS} FROM branch_month_costs m
WHERE NOT EXISTS (SELECT 1 FROM b_report_exact b
                  WHERE b.year = m.year AND b.month = m.month AND b.branch_id = m.branch_id)"""

INCREMENTAL_LOAD_SQL = f"WITH {_RECENT_BATCH}\n" + _replaced("b_report_exact")

STAGED_LOAD_RECOVERY_SQL = INCREMENTAL_LOAD_SQL

REPLACE_BY_KEY_SQL = f"WITH {REPORT_EXACT_CTES}\n" + _replaced("report_exact")

INCREMENTAL_LOAD_MONTHS_SQL = f"""WITH
touched AS (SELECT DISTINCT year(date) AS y, month(date) AS m FROM timesheets WHERE date > DATE '{CUTOFF}'),
in_months AS (SELECT t.* FROM timesheets t JOIN touched ON year(t.date) = touched.y AND month(t.date) = touched.m),
{exact_report_over("in_months", "b_")}
""" + _replaced("b_report_exact")


def _backfill_sql(days: list[str]) -> str:
    ctes, unions = [], []
    for i, day in enumerate(days):
        cut = (_dt.date.fromisoformat(day) - _dt.timedelta(days=1)).isoformat()
        ctes.append(f"d{i}_src AS (SELECT * FROM timesheets WHERE date > DATE '{cut}'),"
                    + exact_report_over(f"d{i}_src", f"d{i}_"))
        unions.append(f"SELECT {i} AS day_no, {REPORT_COLS} FROM d{i}_report_exact")
    body = ",\n".join(ctes)
    return f"""WITH {body},
all_days AS ({' UNION ALL '.join(unions)}),
last_day AS (SELECT *, max(day_no) OVER (PARTITION BY year, month, branch_id) AS last_no FROM all_days),
batch AS (SELECT {REPORT_COLS} FROM last_day WHERE day_no = last_no)
""" + _replaced("batch")


BACKFILL_DAILY_LOADS_SQL = _backfill_sql(BACKFILL_DAYS)

# CSV exports ------------------------------------------------------------------

_EXPORT_FIELDS = ["f_id", "f_emp", "f_date", "f_in", "f_out"]

EXPORT_LINES_CTE = f"""
el_a AS (
  SELECT file_name, line_no, line,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS nb
  FROM timesheet_exports),
el_b AS (
  SELECT *, CASE WHEN ends_with(nb, chr(13)) THEN substr(nb, 1, length(nb) - 1) ELSE nb END AS clean FROM el_a),
el_c AS (
  SELECT *, string_split(clean, ',') AS parts FROM el_b
  WHERE trim(clean) <> '' AND clean <> 'timesheet_id,employee_id,date,checkin,checkout'),
el_d AS (
  SELECT *, {", ".join(f"regexp_replace(trim(parts[{i + 1}]), '^\"(.*)\"$', '\\1') AS {n}" for i, n in enumerate(_EXPORT_FIELDS))},
         CAST(strptime(regexp_extract(file_name, '_([0-9]{{8}})\\.csv$', 1), '%Y%m%d') AS DATE) AS export_date
  FROM el_c),
el_e AS (
  SELECT *, CASE WHEN len(parts) <> 5 THEN 'field_count'
                 WHEN NOT regexp_matches(coalesce(f_id, ''), '^[0-9]+$') THEN 'bad_id'
                 WHEN f_emp <> '' AND NOT regexp_matches(f_emp, '^[0-9]+$') THEN 'bad_employee_id'
                 WHEN NOT regexp_matches(coalesce(f_date, ''), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                      OR try_strptime(f_date, '%Y-%m-%d') IS NULL THEN 'bad_date' END AS reason
  FROM el_d),
parsed AS (
  SELECT file_name, line_no, export_date, CAST(f_id AS BIGINT) AS timesheet_id,
         CAST(nullif(f_emp, '') AS BIGINT) AS employee_id, CAST(strptime(f_date, '%Y-%m-%d') AS DATE) AS date,
         nullif(f_in, '') AS checkin, nullif(f_out, '') AS checkout
  FROM el_e WHERE reason IS NULL),
quarantined AS (SELECT file_name, line_no, line, reason FROM el_e WHERE reason IS NOT NULL)"""

CSV_EXPORT_PARSE_SQL = f"WITH {EXPORT_LINES_CTE}\nSELECT * FROM parsed"

CSV_EXPORT_QUARANTINE_SQL = f"WITH {EXPORT_LINES_CTE}\nSELECT * FROM quarantined"

CSV_EXPORT_LATEST_SQL = f"""WITH {EXPORT_LINES_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY timesheet_id
                                   ORDER BY export_date DESC, line_no DESC, file_name DESC) AS rn FROM parsed)
SELECT timesheet_id, employee_id, date, checkin, checkout, export_date, file_name, line_no FROM r WHERE rn = 1"""

EXPORT_RECORD_HISTORY_SQL = f"""WITH {EXPORT_LINES_CTE},
d AS (SELECT *, row_number() OVER (PARTITION BY timesheet_id, export_date ORDER BY line_no DESC, file_name DESC) AS rn FROM parsed),
v AS (SELECT *, row(employee_id, date, checkin, checkout) AS content, lag(export_date) OVER w AS before,
             lag(row(employee_id, date, checkin, checkout)) OVER w AS content_before
      FROM d WHERE rn = 1 WINDOW w AS (PARTITION BY timesheet_id ORDER BY export_date))
SELECT timesheet_id, export_date AS valid_from, lead(export_date) OVER (PARTITION BY timesheet_id ORDER BY export_date) AS valid_to,
       employee_id, date, checkin, checkout
FROM v WHERE before IS NULL OR content IS DISTINCT FROM content_before"""

DAILY_CSV_LOAD_SQL = f"""WITH {EXPORT_LINES_CTE},
day_rows AS (
  SELECT timesheet_id, employee_id, date, checkin, checkout, CAST(NULL AS TIMESTAMP) AS recorded_at,
         CAST(NULL AS VARCHAR) AS source, CAST(NULL AS VARCHAR) AS note
  FROM parsed WHERE export_date = DATE '{EXPORT_DAY}' AND date >= DATE '{EXPORT_DAY}'),
{exact_report_over("day_rows", "b_")}
""" + _replaced("b_report_exact")

LOAD_SINCE_LAST_UPDATE_SQL = f"""WITH {REPORT_EXACT_CTES},
k AS (
  SELECT DISTINCT year(t.date) AS year, month(t.date) AS month, e.branch_id
  FROM timesheets t JOIN employees e ON t.employee_id = e.employe_id
  WHERE e.branch_id IS NOT NULL AND (t.recorded_at >= TIMESTAMP '2024-11-01'
    OR EXISTS (SELECT 1 FROM employees n WHERE n.employe_id = t.employee_id AND n.updated_at >= TIMESTAMP '2024-11-01'))),
b AS (SELECT r.* FROM report_exact r JOIN k ON r.year = k.year AND r.month = k.month AND r.branch_id = k.branch_id)""" + _replaced("b")

ALL_SITES_MONTHLY_COST_SQL = f"""WITH {EXPORT_LINES_CTE},
ls AS (SELECT *, row_number() OVER (PARTITION BY timesheet_id ORDER BY export_date DESC, line_no DESC, file_name DESC) AS rn FROM parsed),
sites AS (
  SELECT timesheet_id * 10 AS timesheet_id, employee_id, date, checkin, checkout, recorded_at, 'central' AS source, note FROM timesheets
  UNION ALL
  SELECT timesheet_id * 10 + 1, employee_id, date, checkin, checkout, NULL, 'remote', NULL FROM ls WHERE rn = 1),
{exact_report_over("sites", "a_")},
rh AS (
  SELECT s.yr, s.mo, e.branch_id, CAST(coalesce(sum(s.secs) FILTER (WHERE s.source = 'remote'), 0) AS DOUBLE) / 3600.0 AS remote_hours
  FROM a_sx s JOIN employees e ON s.employee_id = e.employe_id WHERE e.salary IS NOT NULL GROUP BY s.yr, s.mo, e.branch_id)
SELECT r.*, rh.remote_hours FROM a_report_exact r JOIN rh ON r.year = rh.yr AND r.month = rh.mo AND r.branch_id = rh.branch_id"""

# Working time and true cost ------------------------------------------------------

EMPLOYEE_BRANCH_COSTS_CTES = SHIFTS_EXACT_CTES + """,
ec_s AS (SELECT *, row_number() OVER () AS rid FROM sx WHERE employee_id IS NOT NULL),
ec_v AS (SELECT DISTINCT employe_id, branch_id, salary, updated_at FROM employees),
ec_j AS (
  SELECT s.rid, s.yr, s.mo, s.employee_id, coalesce(s.secs, 0) AS secs, v.branch_id, v.salary,
         row_number() OVER (PARTITION BY s.rid ORDER BY v.updated_at >= s.date + INTERVAL 1 DAY,
                            CASE WHEN v.updated_at < s.date + INTERVAL 1 DAY THEN v.updated_at END DESC, v.updated_at) AS rn
  FROM ec_s s JOIN ec_v v ON s.employee_id = v.employe_id),
ec_h AS (SELECT *, sum(secs) OVER (PARTITION BY employee_id, yr, mo) AS month_secs FROM ec_j WHERE rn = 1),
ec AS (
  SELECT employee_id, yr, mo, branch_id, secs, CASE WHEN salary IS NULL THEN 0 ELSE secs END AS paid_secs,
         CASE WHEN salary IS NULL OR month_secs = 0 THEN 0.0
              ELSE CAST(salary AS DOUBLE) * CAST(secs AS DOUBLE) / CAST(month_secs AS DOUBLE) END AS cost
  FROM ec_h)"""

PAYROLL_COST_ALLOCATION_SQL = f"""WITH {EMPLOYEE_BRANCH_COSTS_CTES}
SELECT yr AS year, mo AS month, branch_id, count(DISTINCT employee_id) AS employees, CAST(sum(secs) AS DOUBLE) / 3600.0 AS hours,
       CAST(sum(paid_secs) AS DOUBLE) / 3600.0 AS paid_hours, sum(cost) AS cost,
       CASE WHEN sum(paid_secs) > 0 THEN sum(cost) / (CAST(sum(paid_secs) AS DOUBLE) / 3600.0) END AS cost_per_hour
FROM ec GROUP BY yr, mo, branch_id"""

COST_CHANGE_DRIVERS_SQL = f"""WITH {EMPLOYEE_BRANCH_COSTS_CTES},
e AS (
  SELECT employee_id, branch_id, yr * 12 + mo AS m, sum(cost) AS c, CAST(sum(paid_secs) AS DOUBLE) / 3600.0 AS h
  FROM ec WHERE branch_id IS NOT NULL GROUP BY employee_id, branch_id, yr * 12 + mo HAVING sum(paid_secs) > 0),
t AS (SELECT branch_id, m, sum(c) / sum(h) AS ratio FROM e GROUP BY branch_id, m),
s AS (
  SELECT b.branch_id, b.m, sum(b.c) AS c, sum(b.h) AS h, sum(a.c) AS c0, sum(a.h) AS h0
  FROM e b JOIN e a ON a.employee_id = b.employee_id AND a.branch_id = b.branch_id AND a.m = b.m - 1 GROUP BY b.branch_id, b.m)
SELECT CAST((t.m - 1) // 12 AS INTEGER) AS year, CAST((t.m - 1) % 12 + 1 AS INTEGER) AS month, t.branch_id,
       p.ratio AS prev_ratio, t.ratio, round(c0 / h0 - p.ratio, 4) AS leavers_effect, round((c - c0) / h0, 4) AS pay_effect,
       round(c / h - c / h0, 4) AS hours_effect, round(t.ratio - c / h, 4) AS joiners_effect
FROM t JOIN t p ON p.branch_id = t.branch_id AND p.m = t.m - 1 LEFT JOIN s ON s.branch_id = t.branch_id AND s.m = t.m"""

MONTH_CLOSE_RESTATEMENT_SQL = ("""WITH in_time AS (
  SELECT * FROM timesheets WHERE recorded_at < CAST(date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP)),"""
    + exact_report_over("in_time", "c_") + "," + REPORT_EXACT_CTES + """
SELECT f.year, f.month, f.branch_id, c.hours_diff AS closed_hours, f.hours_diff AS final_hours, c.salary AS closed_salary,
       f.salary AS final_salary, c.salary_per_hour AS closed_ratio, f.salary_per_hour AS final_ratio,
       c.year IS NULL OR round(c.hours_diff * 3600) <> round(f.hours_diff * 3600) OR c.salary <> f.salary AS restated
FROM report_exact f LEFT JOIN c_report_exact c ON f.year = c.year AND f.month = c.month AND f.branch_id = c.branch_id""")

OVERLAPPING_SHIFTS_SQL = f"""WITH {SHIFTS_EXACT_CTES},
o_s AS (
  SELECT employee_id, secs, CAST(date AS TIMESTAMP) + to_seconds(ci_s) AS a, CAST(date AS TIMESTAMP) + to_seconds(co_s) AS b,
         row_number() OVER () AS rid
  FROM sx WHERE employee_id IS NOT NULL AND secs > 0),
o_m AS (SELECT *, max(b) OVER (PARTITION BY employee_id ORDER BY a, b, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM o_s),
o_b AS (SELECT *, count(*) FILTER (WHERE seen IS NULL OR a >= seen) OVER (PARTITION BY employee_id ORDER BY a, b, rid
                                                                          ROWS UNBOUNDED PRECEDING) AS block FROM o_m)
SELECT employee_id, min(a) AS block_start, max(b) AS block_end, count(*) AS records, CAST(sum(secs) AS BIGINT) AS counted_seconds,
       CAST(epoch(max(b)) - epoch(min(a)) AS BIGINT) AS covered_seconds,
       CAST(sum(secs) - (epoch(max(b)) - epoch(min(a))) AS BIGINT) AS excess_seconds
FROM o_b GROUP BY employee_id, block HAVING count(*) > 1"""

HOURLY_STAFFING_SQL = f"""WITH {SHIFTS_EXACT_CTES}, {LATEST_EMPLOYEES_CTE},
h_s AS (
  SELECT employee_id, date, ci_s, co_s, unnest(range(CAST(floor(ci_s / 3600) AS BIGINT), CAST(ceil(co_s / 3600) AS BIGINT))) AS h
  FROM sx WHERE secs > 0)
SELECT l.branch_id, CAST(s.date + CAST(s.h // 24 AS INTEGER) AS DATE) AS day, CAST(s.h % 24 AS INTEGER) AS hour,
       count(DISTINCT s.employee_id) AS employees,
       CAST(sum(least(s.co_s, (s.h + 1) * 3600) - greatest(s.ci_s, s.h * 3600)) AS DOUBLE) / 3600.0 AS staffed_hours
FROM h_s s LEFT JOIN latest_employees l ON s.employee_id = l.employe_id GROUP BY 1, 2, 3"""

ROLLING_WEEK_HOURS_SQL = f"""WITH {SHIFTS_EXACT_CTES},
w_d AS (SELECT employee_id, date, CAST(coalesce(sum(secs), 0) AS DOUBLE) / 3600.0 AS hours FROM sx
        WHERE employee_id IS NOT NULL GROUP BY employee_id, date)
SELECT a.employee_id, a.date, a.hours AS day_hours, sum(b.hours) AS week_hours, CAST(count(*) AS INTEGER) AS week_days
FROM w_d a JOIN w_d b ON a.employee_id = b.employee_id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.employee_id, a.date, a.hours"""

# Streaming jobs, once the whole stream is consumed ------------------------------

STREAMING_REDELIVERY_DEDUP_SQL = f"""
SELECT {TS_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY timesheet_id ORDER BY recorded_at) AS rn FROM timesheets) t
WHERE rn = 1"""

STREAMING_CSV_INGEST_SQL = CSV_EXPORT_PARSE_SQL

_ON_TIME = "recorded_at < CAST(date + INTERVAL 3 DAY AS TIMESTAMP)"

STREAMING_MONTHLY_COST_SQL = (f"WITH accepted AS (SELECT * FROM timesheets WHERE {_ON_TIME}),"
                              + exact_report_over("accepted", "a_") + "\nSELECT * FROM a_report_exact")

STREAMING_DAILY_PUNCH_COUNTS_SQL = f"""
WITH t AS (SELECT DISTINCT timesheet_id, date, source,
                  checkout IS NULL OR trim(checkout) = '' AS is_open, NOT ({_ON_TIME}) AS late
           FROM timesheets)
SELECT date, source, count(*) FILTER (WHERE NOT late) AS records,
       count(*) FILTER (WHERE NOT late AND is_open) AS open_records,
       count(*) FILTER (WHERE late) AS late_dropped
FROM t GROUP BY date, source HAVING count(*) FILTER (WHERE NOT late) > 0"""

UPLOAD_SESSIONS_SQL = f"""WITH {LATEST_EMPLOYEES_CTE},
u AS (SELECT DISTINCT l.branch_id, t.timesheet_id, t.recorded_at AS came
      FROM timesheets t LEFT JOIN latest_employees l ON t.employee_id = l.employe_id),
p AS (SELECT *, lag(came) OVER (PARTITION BY branch_id ORDER BY came, timesheet_id) AS before FROM u),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR came - before > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY branch_id ORDER BY came, timesheet_id ROWS UNBOUNDED PRECEDING) AS n FROM p)
SELECT branch_id, min(came) AS session_start, max(came) AS session_end, count(*) AS records FROM s GROUP BY branch_id, n"""

# Result-stating SQL per job name.
ORACLE_SQL = {
    name[:-4].lower(): value for name, value in sorted(globals().items())
    if name.endswith("_SQL") and isinstance(value, str)
}
