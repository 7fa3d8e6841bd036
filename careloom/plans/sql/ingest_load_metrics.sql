-- ingest_load_metrics: reference SQL over the shared views.
SELECT source, count(caregiver_id) AS lines_ok, count(*) - count(caregiver_id) AS lines_skipped FROM cg_clean GROUP BY source
UNION ALL
SELECT source, count(carelog_id), count(*) - count(carelog_id) FROM cl_clean GROUP BY source
