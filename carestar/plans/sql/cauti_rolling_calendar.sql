-- uses: star
months AS (SELECT DISTINCT year, month, year * 12 + month - 1 AS idx FROM dim_date),
base AS (SELECT state, year * 12 + month - 1 AS idx, cauti_index FROM star_hd)
SELECT b.state, m.year, m.month,
    CASE WHEN count(b.cauti_index) > 0 THEN sum(b.cauti_index) / count(b.cauti_index) END AS cauti_3m
FROM months m JOIN base b ON b.idx BETWEEN m.idx - 2 AND m.idx
GROUP BY b.state, m.year, m.month
