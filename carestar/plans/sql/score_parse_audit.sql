WITH cells AS (
    SELECT 'score' AS column_name, score AS raw_value FROM complications_deaths
    UNION ALL
    SELECT 'sample', sample FROM complications_deaths
)
SELECT column_name, raw_value, count(*) AS row_count
FROM cells
WHERE raw_value IS NOT NULL AND raw_value NOT IN ('Not Available', 'N/A', '')
  AND NOT regexp_full_match(raw_value, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
GROUP BY column_name, raw_value
