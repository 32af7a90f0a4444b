-- uses: star
lags AS (
    SELECT MEASURE_ID AS measure_id,
        datediff('day', CAST(try_strptime(END_DATE, '%m/%d/%Y') AS DATE), CAST(FETCHED_AT AS DATE)) AS lag_days
    FROM meas_clean
    WHERE regexp_full_match(END_DATE, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(END_DATE, '%m/%d/%Y') IS NOT NULL
)
SELECT measure_id, count(*) AS row_count,
    count(*) FILTER (WHERE lag_days > 365) AS late_rows,
    count(*) FILTER (WHERE lag_days < 0) AS early_rows,
    CAST(max(lag_days) AS INTEGER) AS max_lag_days,
    avg(lag_days) AS mean_lag_days
FROM lags GROUP BY measure_id
