-- weekly_hours_all_weeks: reference SQL over the shared views.
SELECT caregiver_id, week_start, mins, mins > 2400 AS is_overtime, greatest(0, mins - 2400) AS excess_mins
FROM weekly_hours
