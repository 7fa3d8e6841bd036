-- merge_metrics: reference SQL over the shared views.
, keyed AS (
  SELECT DISTINCT source, seq, caregiver_id AS k, 'cg' AS kind FROM cg_clean WHERE caregiver_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT source, seq, carelog_id, 'cl' FROM cl_clean WHERE carelog_id IS NOT NULL
), firsts AS (SELECT kind, k, min(seq) AS first FROM keyed GROUP BY kind, k)
SELECT source, count(*) FILTER (WHERE seq = first) AS keys_inserted,
       count(*) FILTER (WHERE seq > first) AS keys_updated
FROM keyed JOIN firsts USING (kind, k) GROUP BY source
