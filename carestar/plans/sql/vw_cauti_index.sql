-- uses: star
SELECT hospital_name, state, region, year, month_name,
    avg(cauti_index) AS avg_cauti_index,
    CAST(sum(sample_size) AS BIGINT) AS total_patient_days
FROM star_hdx
WHERE category = 'Infection'
GROUP BY hospital_name, state, region, year, month_name
