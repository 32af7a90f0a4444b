-- uses: star
monthly AS (
    SELECT state, year, month, month_name, avg(cauti_index) AS c
    FROM star_hdx WHERE category = 'Infection' GROUP BY state, year, month, month_name
)
SELECT state, year, month, month_name,
    CAST(round(CAST(c AS DECIMAL(28, 10)), 3) AS DOUBLE) AS monthly_cauti,
    CAST(round(CAST(avg(c) OVER (PARTITION BY state ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
                    AS DECIMAL(28, 10)), 3) AS DOUBLE) AS rolling_3m_avg
FROM monthly
ORDER BY state NULLS LAST, year, month
