-- model_caregiver: reference SQL over the shared views.
, emp AS (SELECT row_number() OVER (ORDER BY s COLLATE "binary") AS id, s FROM (SELECT DISTINCT status AS s FROM stage_caregivers WHERE status IS NOT NULL)),
app AS (SELECT row_number() OVER (ORDER BY s COLLATE "binary") AS id, s FROM (SELECT DISTINCT applicant_status AS s FROM stage_caregivers WHERE applicant_status IS NOT NULL))
SELECT c.caregiver_id, c.franchisor_id, c.agency_id, c.locations_id, c.profile_id,
  nullif(c.external_id, '') AS external_id,
  CAST(app.id AS SMALLINT) AS applicant_status_id, CAST(emp.id AS SMALLINT) AS employment_status_id,
  coalesce(c.status = 'active', false) AS is_active
FROM stage_caregivers c LEFT JOIN emp ON c.status = emp.s LEFT JOIN app ON c.applicant_status = app.s
