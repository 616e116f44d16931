-- uses: agreeing_incidents
SELECT * REPLACE (nullif(opened_on_timestamp, TIMESTAMP '1900-01-01') AS opened_on_timestamp,
                  nullif(resolved_on_timestamp, TIMESTAMP '1900-01-01') AS resolved_on_timestamp)
FROM agreeing_incidents
