-- ingest_first_seen: reference SQL over the shared views.
SELECT carelog_id,
  arg_min(source, seq * 10000000000 + line_no) AS first_source,
  arg_max(source, seq * 10000000000 + line_no) AS winning_source,
  arg_max(line_no, seq * 10000000000 + line_no) AS winning_line_no,
  count(*) AS lines
FROM cl_clean WHERE carelog_id IS NOT NULL GROUP BY carelog_id
