-- uses: star
SELECT 'dim_hospital' AS step, (SELECT count(*) FROM dim_hospital) AS rows_affected
UNION ALL SELECT 'dim_diagnosis', (SELECT count(*) FROM dim_diagnosis)
UNION ALL SELECT 'fact_encounters', (SELECT count(*) FROM fact_encounters)
