-- dim_profile: reference SQL over the shared views.
SELECT DISTINCT profile_id FROM stage_caregivers WHERE profile_id IS NOT NULL
