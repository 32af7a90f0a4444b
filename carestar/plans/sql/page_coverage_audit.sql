WITH pages AS (
    SELECT *, http_status = 200 AND CASE WHEN coalesce(json_valid(body), FALSE) THEN json_type(body) = 'OBJECT' ELSE FALSE END AS good
    FROM feed_pages
)
SELECT dataset, CAST(fetched_at AS DATE) AS fetch_date, count(*) AS pages,
    count(*) FILTER (WHERE good) AS good_pages,
    CAST(coalesce(sum(CASE WHEN good THEN
        CASE WHEN json_type(json_extract(CASE WHEN good THEN body END, '$.results')) = 'ARRAY'
             THEN json_array_length(json_extract(CASE WHEN good THEN body END, '$.results')) END END), 0) AS BIGINT) AS records,
    max(CASE WHEN good THEN TRY_CAST(json_extract_string(CASE WHEN good THEN body END, '$.count') AS BIGINT) END) AS reported_count,
    count(*) FILTER (WHERE http_status <> 200) AS refused_pages
FROM pages GROUP BY dataset, CAST(fetched_at AS DATE)
