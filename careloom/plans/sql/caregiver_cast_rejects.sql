-- caregiver_cast_rejects: reference SQL over the shared views.
, cells AS (
  SELECT source, line_no, caregiver_id AS key_value, unnest([
    {'c': 'birthday_date', 'v': birthday_date}, {'c': 'onboarding_date', 'v': onboarding_date}]) AS cell
  FROM cg_clean WHERE caregiver_id IS NOT NULL
)
SELECT source, line_no, key_value, cell.c AS column_name, cell.v AS value FROM cells
WHERE cell.v IS NOT NULL AND (NOT regexp_full_match(cell.v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_cast(cell.v AS DATE) IS NULL)
