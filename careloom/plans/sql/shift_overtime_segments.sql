-- shift_overtime_segments: reference SQL over the shared views.
, labels AS (
  SELECT CASE WHEN hour(v.in_at) BETWEEN 6 AND 17 THEN 'day' WHEN hour(v.in_at) BETWEEN 18 AND 21 THEN 'evening' ELSE 'night' END AS shift_bucket,
    isodow(v.in_at) IN (6, 7) AS is_weekend,
    CAST(v.out_at AS DATE) > CAST(v.in_at AS DATE) AS is_overnight,
    o.caregiver_id IS NOT NULL AS in_ot_week,
    coalesce(v.is_split, false) AS is_split,
    epoch_us(v.out_at) - epoch_us(v.in_at) AS us
  FROM visit_base v LEFT JOIN overtime_by_week o
    ON o.caregiver_id = v.caregiver_id AND o.week_start = date_trunc('week', v.in_at)
  WHERE v.actual_mins IS NOT NULL)
SELECT shift_bucket, is_weekend, is_overnight, in_ot_week, count(*) AS visits,
  (sign(sum(us)) * ((2 * abs(CAST(sum(us) AS HUGEINT)) * 10 + CAST(count(*) * 60000000 AS HUGEINT)) // (2 * CAST(count(*) * 60000000 AS HUGEINT))) / 10.0) AS avg_duration_mins,
  (sign(100 * count(*) FILTER (WHERE is_split)) * ((2 * abs(CAST(100 * count(*) FILTER (WHERE is_split) AS HUGEINT)) * 10 + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 10.0) AS split_rate_pct
FROM labels GROUP BY ALL ORDER BY in_ot_week DESC, shift_bucket, is_weekend, is_overnight
