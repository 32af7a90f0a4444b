SELECT 'hospital_general' AS feed, count(*) AS row_count, 12 AS column_count FROM hospital_general
UNION ALL
SELECT 'complications_deaths', count(*), 13 FROM complications_deaths
