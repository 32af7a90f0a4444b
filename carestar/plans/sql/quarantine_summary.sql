-- uses: star
set_aside AS (
    SELECT 'pages' AS source, CASE WHEN http_status <> 200 THEN 'refused' ELSE 'unreadable' END AS reason, fetched_at FROM feed_pages
    WHERE http_status <> 200 OR NOT CASE WHEN coalesce(json_valid(body), FALSE) THEN json_type(body) = 'OBJECT' ELSE FALSE END
    UNION ALL
    SELECT 'unmatched_measures', CASE WHEN PROVIDER_ID IS NULL THEN 'null_provider'
        WHEN PROVIDER_ID NOT IN (SELECT provider_id FROM dim_hospital) THEN 'unknown_provider' ELSE 'null_measure' END, FETCHED_AT
    FROM meas_rows WHERE PROVIDER_ID IS NULL OR MEASURE_ID IS NULL OR PROVIDER_ID NOT IN (SELECT provider_id FROM dim_hospital)
    UNION ALL
    SELECT 'unparsed_numbers', column_name, fetched_at
    FROM (SELECT fetched_at, score, sample FROM complications_deaths) UNPIVOT (cell FOR column_name IN (score, sample))
    WHERE cell NOT IN ('Not Available', 'N/A', '') AND NOT regexp_full_match(cell, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
)
SELECT source, reason, CAST(fetched_at AS DATE) AS fetch_date, count(*) AS quarantined FROM set_aside GROUP BY ALL
