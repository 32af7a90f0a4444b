-- uses: star
per_year AS (
    SELECT state, year, avg(readmission_rate) AS m, CAST(sum(sample_size) AS BIGINT) AS total_cases
    FROM star_hdx WHERE category = 'Readmission' GROUP BY state, year
),
with_prev AS (
    SELECT *, lag(m) OVER (PARTITION BY state ORDER BY year) AS p FROM per_year
)
SELECT state, year,
    CAST(round(CAST(m AS DECIMAL(28, 10)), 2) AS DOUBLE) AS avg_readmission_rate,
    total_cases,
    CAST(round(CAST(p AS DECIMAL(28, 10)), 2) AS DOUBLE) AS prev_year_rate,
    CAST(round(CAST(CASE WHEN p IS NULL OR p = 0 OR m IS NULL THEN NULL ELSE (m - p) / p * 100 END
                    AS DECIMAL(28, 10)), 2) AS DOUBLE) AS yoy_change_pct
FROM with_prev
ORDER BY state NULLS LAST, year
