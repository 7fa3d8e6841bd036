-- caregiver_timesheets: each day is cut wherever a visit starts or ends; pieces within a visit are worked.
, parts AS (
  SELECT caregiver_id, CAST(day AS DATE) AS work_date, greatest(epoch_us(in_at), epoch_us(day)) AS since,
    least(epoch_us(out_at), epoch_us(day + INTERVAL 1 DAY)) AS until
  FROM (SELECT caregiver_id, in_at, out_at, unnest(generate_series(date_trunc('day', in_at), out_at - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
        FROM visit_base WHERE out_at > in_at)
),
cuts AS (SELECT caregiver_id, work_date, since AS edge FROM parts UNION SELECT caregiver_id, work_date, until FROM parts),
pieces AS (SELECT *, lead(edge) OVER (PARTITION BY caregiver_id, work_date ORDER BY edge) AS next_cut FROM cuts),
worked AS (
  SELECT caregiver_id, work_date, sum(next_cut - edge) AS us FROM pieces
  WHERE EXISTS (SELECT 1 FROM parts p WHERE p.caregiver_id = pieces.caregiver_id AND p.work_date = pieces.work_date
                AND p.since <= pieces.edge AND p.until >= pieces.next_cut)
  GROUP BY 1, 2
)
SELECT caregiver_id, work_date, count(*) AS visits, sum(until - since) / 60000000.0 AS clocked_mins, any_value(us) / 60000000.0 AS worked_mins
FROM parts JOIN worked USING (caregiver_id, work_date) GROUP BY 1, 2
