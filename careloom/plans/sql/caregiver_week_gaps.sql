-- caregiver_week_gaps: reference SQL over the shared views.
SELECT caregiver_id, date_trunc('week', start_at) AS week_start, count(*) AS visits,
  count(*) FILTER (WHERE in_at IS NULL AND out_at IS NULL) AS missed,
  coalesce(sum(epoch_us(end_at) - epoch_us(start_at)), 0) / 60000000.0 AS scheduled_mins,
  coalesce(sum(epoch_us(out_at) - epoch_us(in_at)), 0) / 60000000.0 AS clocked_mins,
  (coalesce(sum(epoch_us(end_at) - epoch_us(start_at)), 0)
   - coalesce(sum(epoch_us(out_at) - epoch_us(in_at)), 0)) / 60000000.0 AS gap_mins
FROM visit_base WHERE start_at IS NOT NULL
GROUP BY 1, 2
