WITH good AS (
    SELECT page_id, dataset, body FROM feed_pages
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END
),
records AS (
    SELECT dataset, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS rec
    FROM good WHERE json_type(json_extract(body, '$.results')) = 'ARRAY'
),
record_keys AS (SELECT dataset, unnest(json_keys(rec)) AS raw_key FROM records)
SELECT dataset, raw_key, upper(regexp_replace(raw_key, '[ -]', '_', 'g')) AS normalized, count(*) AS records
FROM record_keys GROUP BY dataset, raw_key
