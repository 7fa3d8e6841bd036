-- ingest_caregivers: reference SQL over the shared views.
SELECT * FROM stage_caregivers
