-- dim_locations: reference SQL over the shared views.
SELECT locations_id, max(location_name) AS name FROM stage_caregivers WHERE locations_id IS NOT NULL GROUP BY locations_id
