-- row_counts: reference SQL over the shared views.
SELECT (SELECT count(*) FROM stage_caregivers) AS stage_caregivers,
  (SELECT count(*) FROM stage_carelogs) AS stage_carelogs,
  (SELECT count(*) FROM stage_caregivers) AS model_caregiver,
  (SELECT count(*) FROM model_carevisit) AS model_carevisit
