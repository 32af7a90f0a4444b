-- uses: star
SELECT hospital_name, state, region, hospital_type, year, month, month_name, quarter,
    CAST(sum(encounter_volume) AS BIGINT) AS total_encounters,
    CAST(sum(sample_size) AS BIGINT) AS total_cases,
    avg(score) AS avg_quality_score
FROM star_hd
GROUP BY hospital_name, state, region, hospital_type, year, month, month_name, quarter
