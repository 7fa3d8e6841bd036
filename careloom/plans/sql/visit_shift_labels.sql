-- visit_shift_labels: reference SQL over the shared views.
SELECT v.carelog_id, v.caregiver_id, date_trunc('week', v.in_at) AS week_start,
  CASE WHEN hour(v.in_at) BETWEEN 6 AND 17 THEN 'day' WHEN hour(v.in_at) BETWEEN 18 AND 21 THEN 'evening' ELSE 'night' END AS shift_bucket,
  isodow(v.in_at) IN (6, 7) AS is_weekend,
  CAST(v.out_at AS DATE) > CAST(v.in_at AS DATE) AS is_overnight,
  o.caregiver_id IS NOT NULL AS in_ot_week,
  coalesce(v.is_split, false) AS is_split, v.actual_mins
FROM visit_base v LEFT JOIN overtime_by_week o
  ON o.caregiver_id = v.caregiver_id AND o.week_start = date_trunc('week', v.in_at)
WHERE v.actual_mins IS NOT NULL
