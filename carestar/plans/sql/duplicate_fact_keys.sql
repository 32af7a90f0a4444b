-- uses: star
SELECT provider_id, measure_id, period_start, count(*) AS facts, count(DISTINCT score) AS distinct_scores,
    min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM fact_lineage
WHERE period_start IS NOT NULL
GROUP BY provider_id, measure_id, period_start
HAVING count(*) > 1
