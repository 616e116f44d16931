WITH columns AS (
    SELECT 'incidents' AS table_name, column_name, column_type, row_number() OVER () AS position
    FROM (DESCRIBE incidents)
    UNION ALL SELECT 'incident_history', column_name, column_type, row_number() OVER () FROM (DESCRIBE incident_history)
    UNION ALL SELECT 'problems', column_name, column_type, row_number() OVER () FROM (DESCRIBE problems)
), cells AS (
    SELECT 'incidents' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM incidents) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'incident_history', *
    FROM (SELECT COLUMNS(*)::TEXT FROM incident_history) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'problems', *
    FROM (SELECT COLUMNS(*)::TEXT FROM problems) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, position::INT AS position,
       replace(lower(column_type), 'varchar', 'string') AS data_type,
       count(cells.column_name) AS row_count, count(cells.column_name) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count
FROM columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
