-- uses: star
SELECT m.PROVIDER_ID AS provider_id, m.MEASURE_ID AS measure_id, m.START_DATE AS start_date, m.FETCHED_AT AS fetched_at,
    CASE
        WHEN m.PROVIDER_ID IS NULL THEN 'null_provider'
        WHEN h.provider_id IS NULL THEN 'unknown_provider'
        WHEN m.MEASURE_ID IS NULL THEN 'null_measure'
        WHEN dx.measure_id IS NULL THEN 'unknown_measure'
    END AS reason
FROM meas_clean m
LEFT JOIN dim_hospital h ON m.PROVIDER_ID = h.provider_id
LEFT JOIN dim_diagnosis dx ON m.MEASURE_ID = dx.measure_id
WHERE m.SCORE IS NOT NULL AND (h.provider_id IS NULL OR dx.measure_id IS NULL)
