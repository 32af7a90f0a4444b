-- uses: star
SELECT f.date_key, count(*) AS facts, count(DISTINCT f.hospital_key) AS hospitals,
    CAST(sum(f.encounter_volume) AS BIGINT) AS total_encounters
FROM fact_encounters f
WHERE f.date_key NOT IN (SELECT date_key FROM dim_date)
GROUP BY f.date_key
