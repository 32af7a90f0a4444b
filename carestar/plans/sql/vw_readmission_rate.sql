-- uses: star
SELECT hospital_name, state, region, year, month_name, quarter,
    avg(readmission_rate) AS avg_readmission_rate,
    CAST(sum(sample_size) AS BIGINT) AS total_cases,
    count(DISTINCT hospital_key) AS hospital_count
FROM star_hdx
WHERE category = 'Readmission'
GROUP BY hospital_name, state, region, year, month_name, quarter
