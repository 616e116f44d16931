SELECT project_id, concat_ws(', ', project_number, project_name) AS project,
       CASE sow_final_available = 'Available, and approved by Customer'
           WHEN true THEN 'On Target' WHEN false THEN 'Off Target' ELSE 'Missing' END AS sow_status,
       coalesce(project_status, 'Missing') AS project_status,
       coalesce(project_milestone, 'Missing') AS project_milestone,
       try_cast(if(isfinite(planned_hours), round(planned_hours), NULL) AS DECIMAL(10, 0)) AS project_planned_hours,
       -- The reporting regions and their countries.
       CASE WHEN country_name IN ('Germany', 'Austria', 'Switzerland', 'Netherlands', 'Belgium') THEN 'Central Europe'
            WHEN country_name IN ('Jersey', 'United Kingdom', 'Ireland', 'Gibraltar', 'Finland', 'Sweden', 'Norway',
                                  'Iceland', 'Denmark') THEN 'North Europe'
            WHEN country_name IN ('Portugal', 'Andorra', 'Spain', 'France', 'Réunion', 'Holy See (Vatican City State)',
                                  'Italy', 'Cyprus', 'Israel', 'Greece') THEN 'South Europe' END AS project_region
FROM projects
