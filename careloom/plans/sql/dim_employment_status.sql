-- dim_employment_status: reference SQL over the shared views.
SELECT CAST(row_number() OVER (ORDER BY employment_status COLLATE "binary") AS SMALLINT) AS employment_status_id, employment_status
FROM (SELECT DISTINCT status AS employment_status FROM stage_caregivers WHERE status IS NOT NULL)
