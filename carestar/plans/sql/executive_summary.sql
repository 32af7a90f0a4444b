-- uses: star
per_state AS (
    SELECT state, avg(avg_los_days) AS avg_los_days, avg(cauti_index) AS avg_cauti_index,
        CAST(sum(encounter_volume) AS BIGINT) AS total_encounters
    FROM star_h GROUP BY state
),
state_names AS (SELECT state, hospital_name, avg(readmission_rate) AS nm FROM star_h GROUP BY state, hospital_name),
state_rates AS (SELECT state, avg(nm) AS r FROM state_names GROUP BY state),
all_names AS (SELECT hospital_name, avg(readmission_rate) AS nm FROM star_h GROUP BY hospital_name)
SELECT 'state' AS grain, s.state, r.r AS avg_readmission_rate, s.avg_los_days, s.avg_cauti_index, s.total_encounters
FROM per_state s LEFT JOIN state_rates r ON s.state IS NOT DISTINCT FROM r.state
UNION ALL
SELECT 'all', CAST(NULL AS VARCHAR), (SELECT avg(nm) FROM all_names), avg(avg_los_days), avg(cauti_index),
    CAST(sum(encounter_volume) AS BIGINT)
FROM star_h
