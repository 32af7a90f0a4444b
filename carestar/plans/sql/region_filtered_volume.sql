-- uses: star
grants AS (SELECT DISTINCT user_name, region FROM region_grants),
visible AS (
    SELECT g.user_name, s.* FROM grants g JOIN star_hd s ON g.region = s.region
)
SELECT user_name, hospital_name, state, region, hospital_type, year, month, month_name, quarter,
    CAST(sum(encounter_volume) AS BIGINT) AS total_encounters,
    CAST(sum(sample_size) AS BIGINT) AS total_cases,
    avg(score) AS avg_quality_score
FROM visible
GROUP BY user_name, hospital_name, state, region, hospital_type, year, month, month_name, quarter
