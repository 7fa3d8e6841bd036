-- keyless_rows: reference SQL over the shared views.
SELECT source, line_no FROM cg_clean WHERE caregiver_id IS NULL
UNION ALL SELECT source, line_no FROM cl_clean WHERE carelog_id IS NULL
