-- uses: star
points AS (
    SELECT provider_id, hospital_name, state, region,
        CAST(round(CAST(avg(score) AS DECIMAL(28, 10)), 2) AS DOUBLE) AS composite_score,
        CAST(sum(encounter_volume) AS BIGINT) AS total_encounters
    FROM star_h GROUP BY provider_id, hospital_name, state, region
),
scored AS (SELECT * FROM points WHERE composite_score IS NOT NULL),
highest AS (
    SELECT 'highest' AS extreme, CAST(row_number() OVER (ORDER BY composite_score DESC, provider_id) AS INTEGER) AS place, *
    FROM scored
),
lowest AS (
    SELECT 'lowest' AS extreme, CAST(row_number() OVER (ORDER BY composite_score ASC, provider_id) AS INTEGER) AS place, *
    FROM scored
)
SELECT extreme, place, provider_id, hospital_name, state, region, composite_score, total_encounters
FROM highest WHERE place <= 10
UNION ALL
SELECT extreme, place, provider_id, hospital_name, state, region, composite_score, total_encounters
FROM lowest WHERE place <= 10
