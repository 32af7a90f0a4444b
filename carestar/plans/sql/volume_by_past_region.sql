-- uses: star
-- The region of every fact's day is looked up among the hospital's deliveries.
deliveries AS (
    SELECT provider_id, run_date, row_number() OVER (
            PARTITION BY provider_id, run_date
            ORDER BY hospital_name NULLS LAST, address NULLS LAST, city NULLS LAST, state NULLS LAST, zip_code NULLS LAST,
                     county_name NULLS LAST, region NULLS LAST, hospital_type NULLS LAST, hospital_ownership NULLS LAST) AS place, region
    FROM hosp_runs QUALIFY place = 1
),
stays AS (
    SELECT provider_id, arg_min(region, run_date) AS first_region, arg_max(region, run_date) AS last_region, min(run_date) AS first_day
    FROM deliveries GROUP BY provider_id
),
known_rows AS (
    SELECT r.PROVIDER_ID AS provider_id, CAST(FETCHED_AT AS DATE) AS run_date, coalesce(period_start, CAST(FETCHED_AT AS DATE)) AS day,
        TRY_CAST(round(SAMPLE) AS BIGINT) AS encounters, first_region, last_region
    FROM meas_rows r JOIN stays s ON r.PROVIDER_ID = s.provider_id AND first_day <= CAST(FETCHED_AT AS DATE)
    WHERE MEASURE_ID IS NOT NULL
    QUALIFY run_date = min(run_date) OVER (PARTITION BY r.PROVIDER_ID, MEASURE_ID, period_start)
),
placed AS (
    SELECT k.day, encounters, last_region, coalesce(d.region, first_region) AS region
    FROM known_rows k ASOF LEFT JOIN deliveries d ON k.provider_id = d.provider_id AND k.day >= d.run_date
)
SELECT region, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS facts,
    CAST(sum(encounters) AS BIGINT) AS total_encounters, count(*) FILTER (WHERE region <> last_region) AS moved_facts
FROM placed GROUP BY ALL
