-- uses: star
SELECT
    CASE GROUPING(region, state, provider_id) WHEN 0 THEN 'hospital' WHEN 1 THEN 'state'
         WHEN 3 THEN 'region' ELSE 'all' END AS grain,
    region, state, provider_id, CAST(sum(encounter_volume) AS BIGINT) AS total_encounters
FROM star_h
GROUP BY ROLLUP (region, state, provider_id)
