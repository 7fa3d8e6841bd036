-- location_name_conflicts: reference SQL over the shared views.
SELECT locations_id, count(DISTINCT coalesce(location_name, chr(0) || 'null')) AS names
FROM stage_caregivers WHERE locations_id IS NOT NULL GROUP BY locations_id HAVING names > 1
