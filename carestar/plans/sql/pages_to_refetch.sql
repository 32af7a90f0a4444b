-- Every position of a run is looked up on its own, then neighbours are joined.
WITH pages AS (
    SELECT dataset, CAST(fetched_at AS DATE) AS fetch_date, page_offset,
        CASE WHEN http_status = 200 AND coalesce(json_valid(body), FALSE) THEN body END AS body
    FROM feed_pages
),
good AS (
    SELECT dataset, fetch_date, page_offset, TRY_CAST(json_extract_string(body, '$.count') AS BIGINT) AS reported,
        CASE WHEN json_type(json_extract(body, '$.results')) = 'ARRAY' THEN json_array_length(json_extract(body, '$.results')) ELSE 0 END AS records
    FROM (SELECT * FROM pages WHERE body IS NOT NULL) WHERE json_type(body) = 'OBJECT'
),
runs AS (
    SELECT dataset, fetch_date, max(reported) AS size
    FROM (SELECT dataset, fetch_date, NULL AS reported FROM pages UNION ALL SELECT dataset, fetch_date, reported FROM good)
    GROUP BY dataset, fetch_date
),
covered AS (
    SELECT DISTINCT dataset, fetch_date, unnest(range(CAST(page_offset AS BIGINT), CAST(page_offset + records AS BIGINT))) AS position FROM good
),
missing AS (
    SELECT dataset, fetch_date, position FROM (SELECT dataset, fetch_date, unnest(range(0, size)) AS position FROM runs)
    ANTI JOIN covered USING (dataset, fetch_date, position)
)
SELECT dataset, fetch_date, min(position) AS missing_offset, count(*) AS missing_records
FROM (SELECT *, position - row_number() OVER (PARTITION BY dataset, fetch_date ORDER BY position) AS stretch FROM missing)
GROUP BY dataset, fetch_date, stretch
UNION ALL
SELECT dataset, fetch_date, 0, NULL FROM runs WHERE size IS NULL
