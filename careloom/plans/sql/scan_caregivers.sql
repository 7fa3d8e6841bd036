-- scan_caregivers: reference SQL over the shared views.
SELECT source, line_no, franchisor_id, agency_id, subdomain, profile_id, caregiver_id, external_id, first_name, last_name, email, phone_number, gender, applicant, birthday_date, onboarding_date, location_name, locations_id, applicant_status, status FROM cg_scan
