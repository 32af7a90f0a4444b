-- uses: star
-- Each key's first delivery gives its facts; those from before the hospital's own first delivery waited for it.
known AS (SELECT provider_id, min(run_date) AS hospital_day FROM hosp_runs GROUP BY provider_id),
delivered AS (
    SELECT r.*, CAST(FETCHED_AT AS DATE) AS day, hospital_day,
        min(CAST(FETCHED_AT AS DATE)) OVER (PARTITION BY r.PROVIDER_ID, MEASURE_ID, period_start) AS key_day
    FROM meas_rows r JOIN known k ON r.PROVIDER_ID = k.provider_id
    WHERE MEASURE_ID IS NOT NULL
)
SELECT PROVIDER_ID AS provider_id, MEASURE_ID AS measure_id, period_start, SCORE AS score,
    TRY_CAST(round(SAMPLE) AS BIGINT) AS sample_size, day AS delivered_on, hospital_day AS loaded_on
FROM delivered WHERE day = key_day AND day < hospital_day
