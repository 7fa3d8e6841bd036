-- dim_agency: reference SQL over the shared views.
SELECT agency_id, CAST(NULL AS VARCHAR) AS name FROM (
  SELECT agency_id FROM stage_caregivers UNION SELECT agency_id FROM stage_carelogs) WHERE agency_id IS NOT NULL
