-- agency_overtime_all_weeks: reference SQL over the shared views.
SELECT c.agency_id, count(DISTINCT w.caregiver_id) AS caregivers_in_agency,
  count(*) AS agency_weeks_observed, count(*) FILTER (WHERE mins > 2400) AS agency_ot_weeks,
  (sign(count(*) FILTER (WHERE mins > 2400)) * ((2 * abs(CAST(count(*) FILTER (WHERE mins > 2400) AS HUGEINT)) * 1000 + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 1000.0) AS agency_ot_week_rate,
  (sign(sum(round(greatest(0, mins - 2400) * 60000000))) * ((2 * abs(CAST(sum(round(greatest(0, mins - 2400) * 60000000)) AS HUGEINT)) * 10 + CAST(3600000000 AS HUGEINT)) // (2 * CAST(3600000000 AS HUGEINT))) / 10.0) AS excess_hours_sum
FROM weekly_hours w JOIN stage_caregivers c USING (caregiver_id)
GROUP BY c.agency_id ORDER BY agency_ot_weeks DESC, agency_ot_week_rate DESC
