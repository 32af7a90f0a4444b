-- uses: star
-- Rows known on their day, marked by whether their key's first delivery brought them.
known AS (SELECT provider_id, min(run_date) AS hospital_day FROM hosp_runs GROUP BY provider_id),
delivered AS (
    SELECT r.PROVIDER_ID AS provider_id, MEASURE_ID AS measure_id, period_start, SCORE AS score, CAST(FETCHED_AT AS DATE) AS day,
        min(CAST(FETCHED_AT AS DATE)) OVER (PARTITION BY r.PROVIDER_ID, MEASURE_ID, period_start) = CAST(FETCHED_AT AS DATE) AS stored
    FROM meas_rows r JOIN known k ON r.PROVIDER_ID = k.provider_id AND hospital_day <= CAST(FETCHED_AT AS DATE)
    WHERE MEASURE_ID IS NOT NULL
),
keys AS (
    SELECT provider_id, measure_id, period_start, count(*) AS stored_facts, min(score) AS lowest_stored,
        max(score) AS highest_stored, list(score) AS scores
    FROM delivered WHERE stored GROUP BY provider_id, measure_id, period_start
)
SELECT d.provider_id, d.measure_id, d.period_start, d.score, count(*) AS deliveries, min(day) AS first_delivered,
    max(day) AS last_delivered, any_value(stored_facts) AS stored_facts, any_value(lowest_stored) AS lowest_stored,
    any_value(highest_stored) AS highest_stored
FROM delivered d JOIN keys k ON d.provider_id = k.provider_id AND d.measure_id = k.measure_id
    AND d.period_start IS NOT DISTINCT FROM k.period_start
WHERE NOT stored AND NOT list_contains(scores, d.score)
GROUP BY d.provider_id, d.measure_id, d.period_start, d.score
