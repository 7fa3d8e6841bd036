-- clock_edit_audit: each line beside the visit's line before it.
, paired AS (
  SELECT source, line_no, carelog_id, caregiver_id, lag(clock_in_actual_datetime) OVER w AS in_before, lag(clock_out_actual_datetime) OVER w AS out_before,
    clock_in_actual_datetime AS in_after, clock_out_actual_datetime AS out_after, row_number() OVER w AS place
  FROM cl_typed WINDOW w AS (PARTITION BY carelog_id ORDER BY seq, line_no)
)
SELECT * EXCLUDE (place) FROM paired
WHERE place > 1 AND (in_before IS DISTINCT FROM in_after OR out_before IS DISTINCT FROM out_after)
