-- uses: star
months AS (SELECT DISTINCT year, month FROM dim_date),
ytd_names AS (
    SELECT m.year, m.month, s.hospital_name, avg(s.readmission_rate) AS nm
    FROM months m JOIN star_hd s ON s.year = m.year AND s.month <= m.month
    GROUP BY m.year, m.month, s.hospital_name
),
ytd AS (SELECT year, month, avg(nm) AS ytd_rate FROM ytd_names GROUP BY year, month),
month_names AS (
    SELECT year, month, hospital_name, avg(readmission_rate) AS nm FROM star_hd GROUP BY year, month, hospital_name
),
monthly AS (SELECT year, month, avg(nm) AS rate FROM month_names GROUP BY year, month)
SELECT m.year, m.month, y.ytd_rate, p.rate AS prior_rate,
    CASE WHEN p.rate IS NULL OR p.rate = 0 THEN NULL ELSE (coalesce(y.ytd_rate, 0) - p.rate) / p.rate END AS ytd_change
FROM months m
LEFT JOIN ytd y ON y.year = m.year AND y.month = m.month
LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
