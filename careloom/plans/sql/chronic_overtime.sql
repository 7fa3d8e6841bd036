-- chronic_overtime: reference SQL over the shared views.
SELECT caregiver_id, count(*) AS weeks_observed, count(*) FILTER (WHERE is_overtime) AS weeks_overtime,
  (sign(count(*) FILTER (WHERE is_overtime)) * ((2 * abs(CAST(count(*) FILTER (WHERE is_overtime) AS HUGEINT)) * 100 + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 100.0) AS ot_rate
FROM overtime_by_week GROUP BY caregiver_id HAVING count(*) >= 4
ORDER BY weeks_overtime DESC, ot_rate DESC, weeks_observed DESC, caregiver_id COLLATE "binary" LIMIT 20
