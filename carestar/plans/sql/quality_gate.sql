-- uses: star
SELECT 'dim_hospital row count' AS check_name, (SELECT count(*) FROM dim_hospital) AS observed,
    '>=' AS op, CAST(100 AS BIGINT) AS threshold, (SELECT count(*) FROM dim_hospital) >= 100 AS passed
UNION ALL
SELECT 'dim_diagnosis row count', (SELECT count(*) FROM dim_diagnosis), '>=', 10, (SELECT count(*) FROM dim_diagnosis) >= 10
UNION ALL
SELECT 'fact_encounters row count', (SELECT count(*) FROM fact_encounters), '>=', 500, (SELECT count(*) FROM fact_encounters) >= 500
UNION ALL
SELECT 'Null hospital_key check', (SELECT count(*) FROM fact_encounters WHERE hospital_key IS NULL), '==', 0,
    (SELECT count(*) FROM fact_encounters WHERE hospital_key IS NULL) = 0
