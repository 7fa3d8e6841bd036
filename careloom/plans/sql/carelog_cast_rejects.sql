-- carelog_cast_rejects: reference SQL over the shared views.
, cells AS (
  SELECT source, line_no, carelog_id AS key_value, unnest([
    {'c': 'start_datetime', 'v': start_datetime}, {'c': 'end_datetime', 'v': end_datetime},
    {'c': 'clock_in_actual_datetime', 'v': clock_in_actual_datetime},
    {'c': 'clock_out_actual_datetime', 'v': clock_out_actual_datetime},
    {'c': 'general_comment_char_count', 'v': general_comment_char_count}]) AS cell
  FROM cl_clean WHERE carelog_id IS NOT NULL
)
SELECT source, line_no, key_value, cell.c AS column_name, cell.v AS value FROM cells
WHERE cell.v IS NOT NULL AND (
  (cell.c <> 'general_comment_char_count' AND (NOT regexp_full_match(cell.v, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
        OR try_cast(cell.v AS TIMESTAMPTZ) IS NULL))
  OR (cell.c = 'general_comment_char_count' AND regexp_full_match(cell.v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(try_cast(cell.v AS DOUBLE))
      AND NOT (try_cast(cell.v AS DOUBLE) BETWEEN -2147483648 AND 2147483647
               AND try_cast(cell.v AS DOUBLE) = floor(try_cast(cell.v AS DOUBLE)))))
