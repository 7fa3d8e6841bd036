-- dim_franchisor: reference SQL over the shared views.
SELECT franchisor_id, CAST(NULL AS VARCHAR) AS name FROM (
  SELECT franchisor_id FROM stage_caregivers UNION SELECT franchisor_id FROM stage_carelogs) WHERE franchisor_id IS NOT NULL
