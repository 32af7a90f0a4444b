-- uses: star
-- Daily type-1 upserts in fetch-date order, stated per id: the first
-- delivery day fixes key, address, city, ZIP, county and created_at; the
-- last one gives name, state, region, type, ownership and updated_at.
per_run AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY provider_id, run_date
            ORDER BY hospital_name ASC NULLS LAST, address ASC NULLS LAST, city ASC NULLS LAST,
                     state ASC NULLS LAST, zip_code ASC NULLS LAST, county_name ASC NULLS LAST,
                     region ASC NULLS LAST, hospital_type ASC NULLS LAST, hospital_ownership ASC NULLS LAST
        ) AS rn
        FROM hosp_runs
    ) WHERE rn = 1
),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY run_date) AS k FROM per_run) WHERE k = 1
),
lasts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY run_date DESC) AS k FROM per_run) WHERE k = 1
)
SELECT CAST(row_number() OVER (ORDER BY f.provider_id) AS BIGINT) AS hospital_key, f.provider_id,
    l.hospital_name, f.address, f.city, l.state, f.zip_code, f.county_name, l.region,
    l.hospital_type, l.hospital_ownership, TRUE AS is_active,
    CAST(f.run_date AS TIMESTAMP) AS created_at, CAST(l.run_date AS TIMESTAMP) AS updated_at
FROM firsts f JOIN lasts l ON f.provider_id = l.provider_id
