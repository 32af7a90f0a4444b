-- uses: star
SELECT provider_id, hospital_name, state, region,
    avg(avg_los_days) AS avg_los, avg(readmission_rate) AS avg_readmission,
    CAST(round(CAST(avg(score) AS DECIMAL(28, 10)), 2) AS DOUBLE) AS composite_score,
    CAST(sum(encounter_volume) AS BIGINT) AS total_encounters
FROM star_h GROUP BY provider_id, hospital_name, state, region
