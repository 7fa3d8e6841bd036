-- dim_external_identifier: reference SQL over the shared views.
SELECT DISTINCT external_id FROM stage_caregivers WHERE external_id IS NOT NULL AND external_id <> ''
