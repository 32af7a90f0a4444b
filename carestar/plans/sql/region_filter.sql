-- uses: star
grants AS (SELECT DISTINCT user_name, region FROM region_grants)
SELECT g.user_name, h.provider_id, h.region FROM grants g JOIN dim_hospital h ON g.region = h.region
