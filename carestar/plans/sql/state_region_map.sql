-- uses: star
SELECT STATE AS state,
    CASE
        WHEN STATE IN ('CT', 'MA', 'ME', 'NH', 'NJ', 'NY', 'PA', 'RI', 'VT') THEN 'Northeast'
        WHEN STATE IN ('IA', 'IL', 'IN', 'KS', 'MI', 'MN', 'MO', 'ND', 'NE', 'OH', 'SD', 'WI') THEN 'Midwest'
        WHEN STATE IN ('AL', 'AR', 'DC', 'DE', 'FL', 'GA', 'KY', 'LA', 'MD', 'MS', 'NC', 'OK', 'SC', 'TN', 'TX', 'VA', 'WV') THEN 'South'
        ELSE 'West'
    END AS region,
    count(DISTINCT PROVIDER_ID) AS hospitals
FROM hosp_clean GROUP BY STATE
