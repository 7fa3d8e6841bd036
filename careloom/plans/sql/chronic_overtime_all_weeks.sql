-- chronic_overtime_all_weeks: reference SQL over the shared views.
SELECT caregiver_id, count(*) AS weeks_observed, count(*) FILTER (WHERE mins > 2400) AS weeks_overtime,
  (sign(count(*) FILTER (WHERE mins > 2400)) * ((2 * abs(CAST(count(*) FILTER (WHERE mins > 2400) AS HUGEINT)) * 100 + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 100.0) AS ot_rate,
  (sign(sum(round(greatest(0, mins - 2400) * 60000000))) * ((2 * abs(CAST(sum(round(greatest(0, mins - 2400) * 60000000)) AS HUGEINT)) * 10 + CAST(3600000000 AS HUGEINT)) // (2 * CAST(3600000000 AS HUGEINT))) / 10.0) AS excess_hours
FROM weekly_hours GROUP BY caregiver_id HAVING count(*) FILTER (WHERE mins > 2400) >= 4
ORDER BY weeks_overtime DESC, ot_rate DESC, weeks_observed DESC, caregiver_id COLLATE "binary" LIMIT 20
