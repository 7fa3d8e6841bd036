-- clock_anomalies: reference SQL over the shared views.
SELECT carelog_id, caregiver_id, in_at, out_at FROM model_carevisit WHERE in_at IS NOT NULL AND out_at IS NOT NULL AND out_at <= in_at
