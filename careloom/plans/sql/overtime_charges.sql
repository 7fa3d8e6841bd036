-- overtime_charges: visits added up in order of clock-in within each caregiver week.
, summed AS (
  SELECT agency_id, caregiver_id, date_trunc('week', in_at) AS week_start, epoch_us(out_at) - epoch_us(in_at) AS us,
    sum(us) OVER (PARTITION BY caregiver_id, week_start ORDER BY in_at, carelog_id ROWS UNBOUNDED PRECEDING) AS total
  FROM visit_base WHERE actual_mins IS NOT NULL
),
charged AS (SELECT *, greatest(total - 144000000000, 0) - greatest(total - us - 144000000000, 0) AS overtime FROM summed)
SELECT agency_id, week_start, count(*) AS overtime_visits, count(DISTINCT caregiver_id) AS caregivers, sum(overtime) / 60000000.0 AS overtime_mins
FROM charged WHERE overtime <> 0 GROUP BY 1, 2
