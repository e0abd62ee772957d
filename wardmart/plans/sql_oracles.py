"""Reference SQL (DuckDB dialect) stating what some queries return, over the input tables.

The tables are registered as views under their names (``admissions`` ...). Each constant is
self-contained; ``TYPED_CTE`` types the raw extract the same way as the Spark reader.
"""

TYPED_CTE = """
typed AS (
  SELECT source_file, line_no, name, age, gender, blood_type, medical_condition,
         CASE WHEN regexp_full_match(date_of_admission, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date_of_admission, '%Y-%m-%d') AS DATE) END AS date_of_admission,
         doctor, hospital, insurance_provider,
         CASE WHEN isnan(billing_amount) THEN NULL ELSE billing_amount END AS billing_amount,
         room_number, admission_type,
         CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) END AS discharge_date,
         medication, test_results, received_at,
         date_of_admission AS adm_text, discharge_date AS dis_text
  FROM admissions
)"""

_DATA = (
    "name, age, gender, blood_type, medical_condition, date_of_admission, doctor, hospital, "
    "insurance_provider, billing_amount, room_number, admission_type, discharge_date, medication, test_results"
)


def _pct(part: str, whole: str) -> str:
    """100 * part / whole to 2 decimals, exact ties to even, with integer arithmetic."""
    num = f"(CAST({part} AS BIGINT) * 10000)"
    den = f"CAST({whole} AS BIGINT)"
    q = f"({num} // {den})"
    r = f"({num} % {den})"
    return f"(CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END) / 100.0"


PROFILE_NULLS_SQL = f"""
WITH {TYPED_CTE},
n AS (SELECT count(*) AS rows FROM typed),
c AS (
  SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS k, 1 AS pos FROM typed UNION ALL
  SELECT 'age', count(*) FILTER (WHERE age IS NULL), 2 FROM typed UNION ALL
  SELECT 'gender', count(*) FILTER (WHERE gender IS NULL), 3 FROM typed UNION ALL
  SELECT 'blood_type', count(*) FILTER (WHERE blood_type IS NULL), 4 FROM typed UNION ALL
  SELECT 'medical_condition', count(*) FILTER (WHERE medical_condition IS NULL), 5 FROM typed UNION ALL
  SELECT 'date_of_admission', count(*) FILTER (WHERE date_of_admission IS NULL), 6 FROM typed UNION ALL
  SELECT 'doctor', count(*) FILTER (WHERE doctor IS NULL), 7 FROM typed UNION ALL
  SELECT 'hospital', count(*) FILTER (WHERE hospital IS NULL), 8 FROM typed UNION ALL
  SELECT 'insurance_provider', count(*) FILTER (WHERE insurance_provider IS NULL), 9 FROM typed UNION ALL
  SELECT 'billing_amount', count(*) FILTER (WHERE billing_amount IS NULL), 10 FROM typed UNION ALL
  SELECT 'room_number', count(*) FILTER (WHERE room_number IS NULL), 11 FROM typed UNION ALL
  SELECT 'admission_type', count(*) FILTER (WHERE admission_type IS NULL), 12 FROM typed UNION ALL
  SELECT 'discharge_date', count(*) FILTER (WHERE discharge_date IS NULL), 13 FROM typed UNION ALL
  SELECT 'medication', count(*) FILTER (WHERE medication IS NULL), 14 FROM typed UNION ALL
  SELECT 'test_results', count(*) FILTER (WHERE test_results IS NULL), 15 FROM typed
)
SELECT column_name, CAST(k AS BIGINT) AS null_count, {_pct('k', 'rows')} AS null_pct
FROM c, n ORDER BY null_count DESC, pos
"""

PROFILE_CATEGORICAL_SQL = f"""
WITH {TYPED_CTE},
n AS (SELECT count(*) AS rows FROM typed),
long AS (
  SELECT 'gender' AS column_name, gender AS value FROM typed UNION ALL
  SELECT 'blood_type', blood_type FROM typed UNION ALL
  SELECT 'medical_condition', medical_condition FROM typed UNION ALL
  SELECT 'insurance_provider', insurance_provider FROM typed UNION ALL
  SELECT 'admission_type', admission_type FROM typed UNION ALL
  SELECT 'medication', medication FROM typed UNION ALL
  SELECT 'test_results', test_results FROM typed
),
g AS (SELECT column_name, value, count(*) AS k FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, CAST(k AS BIGINT) AS count, {_pct('k', 'rows')} AS pct FROM g, n
"""

PROFILE_DATES_SQL = f"""
WITH {TYPED_CTE}
SELECT 'date_of_admission' AS column_name, CAST(count(*) FILTER (WHERE date_of_admission IS NULL) AS BIGINT) AS null_count,
       min(date_of_admission) AS min_date, max(date_of_admission) AS max_date,
       CAST(count(DISTINCT date_of_admission) AS BIGINT) AS distinct_dates FROM typed
UNION ALL
SELECT 'discharge_date', CAST(count(*) FILTER (WHERE discharge_date IS NULL) AS BIGINT),
       min(discharge_date), max(discharge_date), CAST(count(DISTINCT discharge_date) AS BIGINT) FROM typed
"""

PROFILE_DATE_PAIR_SQL = f"""
WITH {TYPED_CTE},
s AS (SELECT CAST(discharge_date - date_of_admission AS BIGINT) AS stay FROM typed)
SELECT CAST(count(*) FILTER (WHERE stay < 0) AS BIGINT) AS discharge_before_admission,
       CAST(min(stay) AS INTEGER) AS min_stay, CAST(max(stay) AS INTEGER) AS max_stay,
       round_even(avg(stay), 2) AS mean_stay,
       CAST(count(*) FILTER (WHERE stay = 0) AS BIGINT) AS zero_day_stays
FROM s
"""

DEDUP_EXACT_SQL = f"""
WITH {TYPED_CTE},
r AS (
  SELECT *, row_number() OVER (PARTITION BY {_DATA} ORDER BY source_file, line_no) AS rn FROM typed
)
SELECT source_file, line_no, {_DATA}, received_at FROM r WHERE rn = 1
"""

ASSIGN_ADMISSION_IDS_SQL = f"""
WITH {TYPED_CTE},
r AS (
  SELECT *, row_number() OVER (PARTITION BY {_DATA} ORDER BY source_file, line_no) AS rn FROM typed
)
SELECT CAST(row_number() OVER (ORDER BY source_file, line_no) AS BIGINT) AS admission_id, source_file, line_no
FROM r WHERE rn = 1
"""

EXTRACT_FILE_PROFILE_SQL = f"""
WITH {TYPED_CTE}
SELECT source_file,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_lines,
       CAST(count(*) - count(DISTINCT line_no) AS BIGINT) AS relanded_rows,
       CAST(count(*) FILTER (WHERE adm_text IS NOT NULL AND date_of_admission IS NULL) AS BIGINT) AS invalid_admission_dates,
       CAST(count(*) FILTER (WHERE dis_text IS NOT NULL AND discharge_date IS NULL) AS BIGINT) AS invalid_discharge_dates,
       CAST(sum((name IS NULL)::INT + (age IS NULL)::INT + (gender IS NULL)::INT + (blood_type IS NULL)::INT
              + (medical_condition IS NULL)::INT + (date_of_admission IS NULL)::INT + (doctor IS NULL)::INT
              + (hospital IS NULL)::INT + (insurance_provider IS NULL)::INT + (billing_amount IS NULL)::INT
              + (room_number IS NULL)::INT + (admission_type IS NULL)::INT + (discharge_date IS NULL)::INT
              + (medication IS NULL)::INT + (test_results IS NULL)::INT) AS BIGINT) AS null_cells,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM typed GROUP BY source_file
"""

MONTHLY_ADMISSION_SERIES_SQL = f"""
WITH {TYPED_CTE},
c AS (SELECT date_trunc('month', date_of_admission) AS m, count(*) AS k FROM typed WHERE date_of_admission IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM c)
SELECT g.month_start, CAST(coalesce(c.k, 0) AS BIGINT) AS admission_count
FROM g LEFT JOIN c ON c.m = g.month_start ORDER BY 1
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH {TYPED_CTE},
k AS (SELECT * FROM typed WHERE name IS NOT NULL AND date_of_admission IS NOT NULL AND doctor IS NOT NULL AND hospital IS NOT NULL),
d AS (SELECT DISTINCT {_DATA} FROM k),
dc AS (SELECT name, date_of_admission, doctor, hospital, count(*) AS distinct_records FROM d GROUP BY 1, 2, 3, 4),
f AS (
  SELECT name, date_of_admission, doctor, hospital, count(*) AS group_rows,
         arg_min(source_file, (source_file, line_no)) AS first_source_file,
         arg_min(line_no, (source_file, line_no)) AS first_line_no
  FROM k GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
)
SELECT f.name, f.date_of_admission, f.doctor, f.hospital, CAST(f.group_rows AS BIGINT) AS group_rows,
       CAST(dc.distinct_records AS BIGINT) AS distinct_records, f.first_source_file, f.first_line_no
FROM f JOIN dc USING (name, date_of_admission, doctor, hospital)
"""

LATE_ARRIVALS_SQL = f"""
WITH {TYPED_CTE},
r AS (
  SELECT *, row_number() OVER (PARTITION BY {_DATA} ORDER BY source_file, line_no) AS rn FROM typed
),
d AS (
  SELECT source_file, line_no, date_of_admission, received_at,
         CAST(date_trunc('month', date_of_admission) + INTERVAL 1 MONTH + INTERVAL 90 DAY AS TIMESTAMP) AS close_at
  FROM r WHERE rn = 1 AND date_of_admission IS NOT NULL
)
SELECT source_file, line_no, strftime(date_of_admission, '%Y-%m') AS year_month, received_at,
       CAST(floor(epoch(received_at - close_at) / 86400) AS INTEGER) AS days_late
FROM d WHERE received_at >= close_at
"""
