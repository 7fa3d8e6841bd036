-- scan_carelogs: reference SQL over the shared views.
SELECT source, line_no, franchisor_id, agency_id, carelog_id, caregiver_id, parent_id, start_datetime, end_datetime, clock_in_actual_datetime, clock_out_actual_datetime, clock_in_method, clock_out_method, status, split, documentation, general_comment_char_count FROM cl_scan
