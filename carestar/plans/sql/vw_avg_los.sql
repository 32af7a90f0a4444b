-- uses: star
SELECT hospital_name, state, hospital_type, measure_name, year, quarter,
    avg(avg_los_days) AS avg_length_of_stay,
    CAST(sum(sample_size) AS BIGINT) AS total_cases
FROM star_hdx
GROUP BY hospital_name, state, hospital_type, measure_name, year, quarter
