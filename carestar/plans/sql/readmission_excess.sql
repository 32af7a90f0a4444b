-- uses: star
rated AS (
    SELECT provider_id, measure_id, CAST(date_key // 10000 AS INTEGER) AS year, sample_size, readmission_rate * sample_size AS readmitted
    FROM fact_encounters WHERE readmission_rate IS NOT NULL AND sample_size > 0
),
expected AS (
    SELECT *, sample_size * sum(readmitted) OVER (PARTITION BY measure_id, year) / sum(sample_size) OVER (PARTITION BY measure_id, year) AS expected FROM rated
)
SELECT provider_id, year, CAST(sum(sample_size) AS BIGINT) AS cases, sum(readmitted) AS readmissions, sum(expected) AS expected_readmissions,
    CASE WHEN sum(expected) <> 0 THEN sum(readmitted) / sum(expected) END AS excess_ratio
FROM expected GROUP BY provider_id, year
