-- uses: project_availability, run_records, content_records, case_records, case_detail_records
SELECT day AS fetch_date,
       (SELECT count(*) FROM project_availability WHERE fetch_date = day AND status = 'found') AS found_projects,
       (SELECT count(*) FROM project_availability WHERE fetch_date = day AND status = 'missing') AS missing_projects,
       (SELECT count(*) FROM project_availability WHERE fetch_date = day AND status = 'error') AS errored_projects,
       (SELECT count(*) FROM run_records WHERE fetch_date = day) AS run_rows,
       (SELECT count(*) FROM content_records WHERE fetch_date = day) AS content_rows,
       (SELECT count(*) FROM case_records WHERE fetch_date = day) AS case_rows,
       (SELECT count(*) FROM case_detail_records WHERE fetch_date = day) AS detail_rows,
       (SELECT count(*) FROM case_detail_records WHERE fetch_date = day AND fetch_failed) AS detail_errors
FROM (SELECT DISTINCT fetch_date AS day FROM api_responses)
