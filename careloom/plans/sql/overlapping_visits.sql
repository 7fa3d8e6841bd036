-- overlapping_visits: reference SQL over the shared views.
, pos AS (SELECT carelog_id, caregiver_id, in_at, out_at FROM visit_base
             WHERE in_at IS NOT NULL AND out_at IS NOT NULL AND out_at > in_at),
scan AS (SELECT *, max(out_at) OVER (PARTITION BY caregiver_id ORDER BY in_at, carelog_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_out_at FROM pos)
SELECT carelog_id, caregiver_id, in_at, out_at, prior_out_at FROM scan WHERE in_at < prior_out_at
