-- duplicate_source_keys: reference SQL over the shared views.
, cgf AS (SELECT line_no, nullif(nullif(trim(COLUMNS(lambda c: c NOT IN ('line_no', 'w')), w), ''), 'None') FROM caregiver_file, ws),
cgr AS (SELECT line_no, nullif(nullif(trim(COLUMNS(lambda c: c NOT IN ('line_no', 'w')), w), ''), 'None') FROM caregiver_reload, ws),
clf AS (SELECT line_no, nullif(nullif(trim(COLUMNS(lambda c: c NOT IN ('line_no', 'w')), w), ''), 'None') FROM carelog_file, ws),
clr AS (SELECT line_no, nullif(nullif(trim(COLUMNS(lambda c: c NOT IN ('line_no', 'w')), w), ''), 'None') FROM carelog_reload, ws),
versions AS (
  SELECT 'caregiver_file' AS source, caregiver_id AS key_value, line_no, struct_pack(*COLUMNS(lambda c: c <> 'line_no'))::VARCHAR AS cells FROM cgf
  UNION ALL SELECT 'caregiver_reload', caregiver_id, line_no, struct_pack(*COLUMNS(lambda c: c <> 'line_no'))::VARCHAR FROM cgr
  UNION ALL SELECT 'carelog_file', carelog_id, line_no, struct_pack(*COLUMNS(lambda c: c <> 'line_no'))::VARCHAR FROM clf
  UNION ALL SELECT 'carelog_reload', carelog_id, line_no, struct_pack(*COLUMNS(lambda c: c <> 'line_no'))::VARCHAR FROM clr
)
SELECT source, key_value, count(*) AS lines, count(DISTINCT cells) AS versions, max(line_no) AS last_line_no
FROM versions WHERE key_value IS NOT NULL
GROUP BY source, key_value HAVING count(*) >= 2
