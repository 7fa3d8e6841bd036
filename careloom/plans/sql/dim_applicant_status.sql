-- dim_applicant_status: reference SQL over the shared views.
SELECT CAST(row_number() OVER (ORDER BY applicant_status COLLATE "binary") AS SMALLINT) AS applicant_status_id, applicant_status
FROM (SELECT DISTINCT applicant_status FROM stage_caregivers WHERE applicant_status IS NOT NULL)
