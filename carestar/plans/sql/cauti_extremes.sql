-- uses: star
per_hospital AS (
    SELECT provider_id, hospital_name, state, avg(cauti_index) AS avg_cauti_index
    FROM star_h GROUP BY provider_id, hospital_name, state
    HAVING avg(cauti_index) IS NOT NULL
),
highest AS (
    SELECT 'highest' AS extreme, CAST(row_number() OVER (ORDER BY avg_cauti_index DESC, provider_id) AS INTEGER) AS place, *
    FROM per_hospital
),
lowest AS (
    SELECT 'lowest' AS extreme, CAST(row_number() OVER (ORDER BY avg_cauti_index ASC, provider_id) AS INTEGER) AS place, *
    FROM per_hospital
)
SELECT extreme, place, provider_id, hospital_name, state, avg_cauti_index FROM highest WHERE place <= 10
UNION ALL
SELECT extreme, place, provider_id, hospital_name, state, avg_cauti_index FROM lowest WHERE place <= 10
