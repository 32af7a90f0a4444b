-- uses: star
-- Daily insert-only loads in fetch-date order: a measure keeps the first
-- name (by character code) delivered on the first day it appears.
meas_runs AS (
    SELECT MEASURE_ID AS measure_id, MEASURE_NAME AS measure_name, CAST(FETCHED_AT AS DATE) AS run_date
    FROM meas_clean WHERE MEASURE_ID IS NOT NULL
),
first_day AS (SELECT measure_id, min(run_date) AS run_date FROM meas_runs GROUP BY measure_id),
picked AS (
    SELECT r.measure_id, min(r.measure_name) AS measure_name, f.run_date
    FROM meas_runs r JOIN first_day f ON r.measure_id = f.measure_id AND r.run_date = f.run_date
    GROUP BY r.measure_id, f.run_date
)
SELECT CAST(row_number() OVER (ORDER BY measure_id) AS BIGINT) AS diagnosis_key, measure_id, measure_name,
    CASE
            WHEN lower(measure_name) LIKE '%readmission%' THEN 'Readmission'
            WHEN lower(measure_name) LIKE '%infection%' OR lower(measure_name) LIKE '%cauti%'
                 OR lower(measure_name) LIKE '%clabsi%' THEN 'Infection'
            WHEN lower(measure_name) LIKE '%mortality%' OR lower(measure_name) LIKE '%death%' THEN 'Mortality'
            WHEN lower(measure_name) LIKE '%complication%' THEN 'Complication'
            ELSE 'Other'
        END AS category,
    CAST(NULL AS VARCHAR) AS sub_category, CAST(run_date AS TIMESTAMP) AS created_at
FROM picked
