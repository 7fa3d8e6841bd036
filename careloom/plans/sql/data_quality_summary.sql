-- data_quality_summary: reference SQL over the shared views.
, cgf AS (SELECT line_no, nullif(nullif(trim(COLUMNS(lambda c: c NOT IN ('line_no', 'w')), w), ''), 'None') FROM caregiver_file, ws),
cgr AS (SELECT line_no, nullif(nullif(trim(COLUMNS(lambda c: c NOT IN ('line_no', 'w')), w), ''), 'None') FROM caregiver_reload, ws),
clf AS (SELECT line_no, nullif(nullif(trim(COLUMNS(lambda c: c NOT IN ('line_no', 'w')), w), ''), 'None') FROM carelog_file, ws),
clr AS (SELECT line_no, nullif(nullif(trim(COLUMNS(lambda c: c NOT IN ('line_no', 'w')), w), ''), 'None') FROM carelog_reload, ws),
versions AS (
  SELECT 'caregiver_file' AS source, caregiver_id AS key_value, line_no, struct_pack(*COLUMNS(lambda c: c <> 'line_no'))::VARCHAR AS cells FROM cgf
  UNION ALL SELECT 'caregiver_reload', caregiver_id, line_no, struct_pack(*COLUMNS(lambda c: c <> 'line_no'))::VARCHAR FROM cgr
  UNION ALL SELECT 'carelog_file', carelog_id, line_no, struct_pack(*COLUMNS(lambda c: c <> 'line_no'))::VARCHAR FROM clf
  UNION ALL SELECT 'carelog_reload', carelog_id, line_no, struct_pack(*COLUMNS(lambda c: c <> 'line_no'))::VARCHAR FROM clr
),
dup_keys AS (SELECT source, key_value, count(*) AS lines, count(DISTINCT cells) AS versions, max(line_no) AS last_line_no
FROM versions WHERE key_value IS NOT NULL
GROUP BY source, key_value HAVING count(*) >= 2)
, cl_rejects_cells AS (
  SELECT source, line_no, carelog_id AS key_value, unnest([
    {'c': 'start_datetime', 'v': start_datetime}, {'c': 'end_datetime', 'v': end_datetime},
    {'c': 'clock_in_actual_datetime', 'v': clock_in_actual_datetime},
    {'c': 'clock_out_actual_datetime', 'v': clock_out_actual_datetime},
    {'c': 'general_comment_char_count', 'v': general_comment_char_count}]) AS cell
  FROM cl_clean WHERE carelog_id IS NOT NULL
),
cl_rejects AS (SELECT source, line_no, key_value, cell.c AS column_name, cell.v AS value FROM cl_rejects_cells
WHERE cell.v IS NOT NULL AND (
  (cell.c <> 'general_comment_char_count' AND (NOT regexp_full_match(cell.v, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
        OR try_cast(cell.v AS TIMESTAMPTZ) IS NULL))
  OR (cell.c = 'general_comment_char_count' AND regexp_full_match(cell.v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(try_cast(cell.v AS DOUBLE))
      AND NOT (try_cast(cell.v AS DOUBLE) BETWEEN -2147483648 AND 2147483647
               AND try_cast(cell.v AS DOUBLE) = floor(try_cast(cell.v AS DOUBLE))))))
, cg_rejects_cells AS (
  SELECT source, line_no, caregiver_id AS key_value, unnest([
    {'c': 'birthday_date', 'v': birthday_date}, {'c': 'onboarding_date', 'v': onboarding_date}]) AS cell
  FROM cg_clean WHERE caregiver_id IS NOT NULL
),
cg_rejects AS (SELECT source, line_no, key_value, cell.c AS column_name, cell.v AS value FROM cg_rejects_cells
WHERE cell.v IS NOT NULL AND (NOT regexp_full_match(cell.v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_cast(cell.v AS DATE) IS NULL))
, winners AS (
  SELECT * FROM (SELECT carelog_id, general_comment_char_count AS text,
                        row_number() OVER (PARTITION BY carelog_id ORDER BY seq DESC, line_no DESC) AS rn
                 FROM cl_clean WHERE carelog_id IS NOT NULL) WHERE rn = 1
), pos AS (
  SELECT carelog_id, caregiver_id, in_at, out_at FROM visit_base
  WHERE in_at IS NOT NULL AND out_at IS NOT NULL AND out_at > in_at
), scan AS (
  SELECT *, max(out_at) OVER (PARTITION BY caregiver_id ORDER BY in_at, carelog_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_out_at FROM pos
)
SELECT 'keyless_lines' AS "check", (SELECT count(*) FROM cg_clean WHERE caregiver_id IS NULL)
                                   + (SELECT count(*) FROM cl_clean WHERE carelog_id IS NULL) AS rows
UNION ALL SELECT 'repeated_keys', (SELECT count(*) FROM dup_keys)
UNION ALL SELECT 'cast_rejects', (SELECT count(*) FROM cl_rejects) + (SELECT count(*) FROM cg_rejects)
UNION ALL SELECT 'visits_without_caregiver', (SELECT count(*) FROM stage_carelogs WHERE caregiver_id IS NULL)
UNION ALL SELECT 'missed_visits', (SELECT count(*) FROM model_carevisit WHERE in_at IS NULL AND out_at IS NULL AND start_at IS NOT NULL)
UNION ALL SELECT 'clock_anomalies', (SELECT count(*) FROM model_carevisit WHERE in_at IS NOT NULL AND out_at IS NOT NULL AND out_at <= in_at)
UNION ALL SELECT 'unreadable_counts', (SELECT count(*) FROM winners w JOIN stage_carelogs s USING (carelog_id)
                                        WHERE w.text IS NOT NULL AND s.general_comment_char_count IS NULL)
UNION ALL SELECT 'overlapping_visits', (SELECT count(*) FROM scan WHERE in_at < prior_out_at)
