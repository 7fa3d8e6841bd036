-- orphan_visits: reference SQL over the shared views.
, first_cg AS (
  SELECT caregiver_id FROM cg_typed WHERE source = 'caregiver_file' GROUP BY caregiver_id
), first_cl AS (
  SELECT * FROM (SELECT carelog_id, caregiver_id, row_number() OVER (PARTITION BY carelog_id ORDER BY line_no DESC) AS rn
                 FROM cl_typed WHERE source = 'carelog_file') WHERE rn = 1
)
SELECT carelog_id, caregiver_id FROM first_cl
WHERE caregiver_id IS NOT NULL AND caregiver_id NOT IN (SELECT caregiver_id FROM first_cg)
