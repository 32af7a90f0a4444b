-- uses: star
rows_with_id AS (
    SELECT MEASURE_ID AS measure_id, MEASURE_NAME AS measure_name, CAST(FETCHED_AT AS DATE) AS fetch_date
    FROM meas_clean WHERE MEASURE_ID IS NOT NULL
),
first_day AS (SELECT measure_id, min(fetch_date) AS fetch_date FROM rows_with_id GROUP BY measure_id),
first_seen AS (
    SELECT r.measure_id, min(r.measure_name) AS first_seen_name
    FROM rows_with_id r JOIN first_day f ON r.measure_id = f.measure_id AND r.fetch_date = f.fetch_date
    GROUP BY r.measure_id
),
per_id AS (
    SELECT measure_id, count(DISTINCT measure_name) AS names,
        count(*) FILTER (WHERE measure_name IS NULL) AS rows_without_name,
        min(measure_name) AS stored_name
    FROM rows_with_id GROUP BY measure_id
)
SELECT p.measure_id, p.names, p.rows_without_name, p.stored_name, s.first_seen_name,
    CASE
        WHEN lower(p.stored_name) LIKE '%readmission%' THEN 'Readmission'
        WHEN lower(p.stored_name) LIKE '%infection%' OR lower(p.stored_name) LIKE '%cauti%'
             OR lower(p.stored_name) LIKE '%clabsi%' THEN 'Infection'
        WHEN lower(p.stored_name) LIKE '%mortality%' OR lower(p.stored_name) LIKE '%death%' THEN 'Mortality'
        WHEN lower(p.stored_name) LIKE '%complication%' THEN 'Complication'
        ELSE 'Other'
    END AS category
FROM per_id p JOIN first_seen s ON p.measure_id = s.measure_id
