-- uses: star
monthly AS (
    SELECT region, year, month, month_name, CAST(sum(encounter_volume) AS BIGINT) AS total_encounters
    FROM star_hd GROUP BY region, year, month, month_name
),
with_prev AS (
    SELECT *, lag(total_encounters) OVER (PARTITION BY region ORDER BY year, month) AS prev_month_encounters
    FROM monthly
)
SELECT region, year, month, month_name, total_encounters, prev_month_encounters,
    CAST(round(CAST(CASE WHEN prev_month_encounters IS NULL OR prev_month_encounters = 0 OR total_encounters IS NULL
                         THEN NULL
                         ELSE CAST(total_encounters - prev_month_encounters AS DOUBLE) / prev_month_encounters * 100 END
                    AS DECIMAL(28, 10)), 1) AS DOUBLE) AS mom_growth_pct
FROM with_prev
ORDER BY region NULLS LAST, year, month
