-- First-load star over the raw feeds, as DuckDB common table expressions:
-- cleaned feeds, hospital and measure dimensions, calendar and facts.
-- Run time (as_of) is 2025-06-30 00:00:00; the calendar spans 2018-2026.
WITH
hosp_clean AS (
    SELECT
        CASE WHEN provider_id IN ('Not Available', 'N/A', '') THEN NULL ELSE provider_id END AS PROVIDER_ID,
        CASE WHEN hospital_name IN ('Not Available', 'N/A', '') THEN NULL ELSE hospital_name END AS HOSPITAL_NAME,
        CASE WHEN address IN ('Not Available', 'N/A', '') THEN NULL ELSE address END AS ADDRESS,
        CASE WHEN city IN ('Not Available', 'N/A', '') THEN NULL ELSE city END AS CITY,
        CASE WHEN state IN ('Not Available', 'N/A', '') THEN NULL ELSE state END AS STATE,
        CASE WHEN zip_code IN ('Not Available', 'N/A', '') THEN NULL ELSE zip_code END AS ZIP_CODE,
        CASE WHEN county_name IN ('Not Available', 'N/A', '') THEN NULL ELSE county_name END AS COUNTY_NAME,
        CASE WHEN phone_number IN ('Not Available', 'N/A', '') THEN NULL ELSE phone_number END AS PHONE_NUMBER,
        CASE WHEN hospital_type IN ('Not Available', 'N/A', '') THEN NULL ELSE hospital_type END AS HOSPITAL_TYPE,
        CASE WHEN hospital_ownership IN ('Not Available', 'N/A', '') THEN NULL ELSE hospital_ownership END AS HOSPITAL_OWNERSHIP,
        CASE WHEN emergency_services IN ('Not Available', 'N/A', '') THEN NULL ELSE emergency_services END AS EMERGENCY_SERVICES,
        fetched_at AS FETCHED_AT
    FROM hospital_general
),
meas_text AS (
    SELECT
        CASE WHEN provider_id IN ('Not Available', 'N/A', '') THEN NULL ELSE provider_id END AS PROVIDER_ID,
        CASE WHEN measure_id IN ('Not Available', 'N/A', '') THEN NULL ELSE measure_id END AS MEASURE_ID,
        CASE WHEN measure_name IN ('Not Available', 'N/A', '') THEN NULL ELSE measure_name END AS MEASURE_NAME,
        CASE WHEN compared_to_national IN ('Not Available', 'N/A', '') THEN NULL ELSE compared_to_national END AS COMPARED_TO_NATIONAL,
        CASE WHEN lower_estimate IN ('Not Available', 'N/A', '') THEN NULL ELSE lower_estimate END AS LOWER_ESTIMATE,
        CASE WHEN higher_estimate IN ('Not Available', 'N/A', '') THEN NULL ELSE higher_estimate END AS HIGHER_ESTIMATE,
        CASE WHEN score IN ('Not Available', 'N/A', '') THEN NULL ELSE score END AS score_text,
        CASE WHEN sample IN ('Not Available', 'N/A', '') THEN NULL ELSE sample END AS sample_text,
        CASE WHEN footnote IN ('Not Available', 'N/A', '') THEN NULL ELSE footnote END AS FOOTNOTE,
        CASE WHEN start_date IN ('Not Available', 'N/A', '') THEN NULL ELSE start_date END AS START_DATE,
        CASE WHEN end_date IN ('Not Available', 'N/A', '') THEN NULL ELSE end_date END AS END_DATE,
        CASE WHEN los_days IN ('Not Available', 'N/A', '') THEN NULL ELSE los_days END AS LOS_DAYS,
        fetched_at AS FETCHED_AT
    FROM complications_deaths
),
meas_num AS (
    SELECT *,
        CASE WHEN regexp_full_match(score_text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(regexp_replace(score_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS score_value,
        CASE WHEN regexp_full_match(sample_text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(regexp_replace(sample_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sample_value,
        CASE WHEN regexp_full_match(LOS_DAYS, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(regexp_replace(LOS_DAYS, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS los_value
    FROM meas_text
),
meas_clean AS (
    SELECT PROVIDER_ID, MEASURE_ID, MEASURE_NAME, COMPARED_TO_NATIONAL, LOWER_ESTIMATE, HIGHER_ESTIMATE,
        CASE WHEN isfinite(score_value) THEN score_value END AS SCORE,
        CASE WHEN isfinite(sample_value) THEN sample_value END AS SAMPLE,
        FOOTNOTE, START_DATE, END_DATE, LOS_DAYS, FETCHED_AT,
        CASE WHEN isfinite(los_value) THEN los_value END AS los_number
    FROM meas_num
),
hosp_runs AS (
    SELECT PROVIDER_ID AS provider_id, HOSPITAL_NAME AS hospital_name, ADDRESS AS address, CITY AS city,
        STATE AS state, ZIP_CODE AS zip_code, COUNTY_NAME AS county_name,
        CASE
            WHEN STATE IN ('CT', 'MA', 'ME', 'NH', 'NJ', 'NY', 'PA', 'RI', 'VT') THEN 'Northeast'
            WHEN STATE IN ('IA', 'IL', 'IN', 'KS', 'MI', 'MN', 'MO', 'ND', 'NE', 'OH', 'SD', 'WI') THEN 'Midwest'
            WHEN STATE IN ('AL', 'AR', 'DC', 'DE', 'FL', 'GA', 'KY', 'LA', 'MD', 'MS', 'NC', 'OK', 'SC', 'TN', 'TX', 'VA', 'WV') THEN 'South'
            ELSE 'West'
        END AS region,
        HOSPITAL_TYPE AS hospital_type, HOSPITAL_OWNERSHIP AS hospital_ownership,
        CAST(FETCHED_AT AS DATE) AS run_date
    FROM hosp_clean
    WHERE PROVIDER_ID IS NOT NULL
),
hosp_src AS (
    SELECT * EXCLUDE (run_date) FROM hosp_runs
),
dim_hospital AS (
    SELECT CAST(row_number() OVER (ORDER BY provider_id) AS BIGINT) AS hospital_key,
        provider_id, hospital_name, address, city, state, zip_code, county_name, region,
        hospital_type, hospital_ownership, TRUE AS is_active,
        TIMESTAMP '2025-06-30 00:00:00' AS created_at, TIMESTAMP '2025-06-30 00:00:00' AS updated_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY provider_id
            ORDER BY hospital_name ASC NULLS LAST, address ASC NULLS LAST, city ASC NULLS LAST,
                     state ASC NULLS LAST, zip_code ASC NULLS LAST, county_name ASC NULLS LAST,
                     region ASC NULLS LAST, hospital_type ASC NULLS LAST, hospital_ownership ASC NULLS LAST
        ) AS rn
        FROM hosp_src
    )
    WHERE rn = 1
),
dim_diagnosis AS (
    SELECT CAST(row_number() OVER (ORDER BY measure_id) AS BIGINT) AS diagnosis_key, measure_id, measure_name,
        CASE
            WHEN lower(measure_name) LIKE '%readmission%' THEN 'Readmission'
            WHEN lower(measure_name) LIKE '%infection%' OR lower(measure_name) LIKE '%cauti%'
                 OR lower(measure_name) LIKE '%clabsi%' THEN 'Infection'
            WHEN lower(measure_name) LIKE '%mortality%' OR lower(measure_name) LIKE '%death%' THEN 'Mortality'
            WHEN lower(measure_name) LIKE '%complication%' THEN 'Complication'
            ELSE 'Other'
        END AS category,
        CAST(NULL AS VARCHAR) AS sub_category,
        TIMESTAMP '2025-06-30 00:00:00' AS created_at
    FROM (
        SELECT MEASURE_ID AS measure_id, min(MEASURE_NAME) AS measure_name
        FROM meas_clean WHERE MEASURE_ID IS NOT NULL GROUP BY MEASURE_ID
    )
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
        CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
        CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
        CAST(weekofyear(d) AS INTEGER) AS week, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
        strftime(d, '%a') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend,
        CAST(year(d + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
        CAST(quarter(d + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_quarter
    FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2018-01-01', DATE '2027-01-01', INTERVAL 1 DAY))
),
meas_rows AS (
    SELECT *,
        CASE WHEN regexp_full_match(START_DATE, '\d{1,2}/\d{1,2}/\d{4}')
             THEN CAST(try_strptime(START_DATE, '%m/%d/%Y') AS DATE) END AS period_start,
        CASE WHEN regexp_full_match(END_DATE, '\d{1,2}/\d{1,2}/\d{4}')
             THEN CAST(try_strptime(END_DATE, '%m/%d/%Y') AS DATE) END AS period_end
    FROM meas_clean
    WHERE SCORE IS NOT NULL
),
fact_lineage AS (
    SELECT CAST(row_number() OVER () AS BIGINT) AS encounter_key, h.hospital_key, dx.diagnosis_key,
        r.PROVIDER_ID AS provider_id, r.MEASURE_ID AS measure_id,
        CAST(strftime(coalesce(r.period_start, DATE '2025-06-30'), '%Y%m%d') AS INTEGER) AS date_key,
        r.SCORE AS score,
        TRY_CAST(round(r.SAMPLE) AS BIGINT) AS sample_size,
        CASE WHEN dx.category = 'Readmission' THEN r.SCORE / 100.0 END AS readmission_rate,
        r.los_number AS avg_los_days,
        CASE WHEN lower(dx.measure_name) LIKE '%cauti%' THEN r.SCORE END AS cauti_index,
        TRY_CAST(round(r.SAMPLE) AS BIGINT) AS encounter_volume,
        r.period_start, r.period_end,
        TIMESTAMP '2025-06-30 00:00:00' AS loaded_at,
        r.FETCHED_AT AS fetched_at
    FROM meas_rows r
    JOIN dim_hospital h ON r.PROVIDER_ID = h.provider_id
    JOIN dim_diagnosis dx ON r.MEASURE_ID = dx.measure_id
),
fact_encounters AS (
    SELECT * EXCLUDE (fetched_at) FROM fact_lineage
),
star_hd AS (
    SELECT f.*, h.hospital_name, h.state, h.region, h.hospital_type, h.hospital_ownership,
        d.year, d.quarter, d.month, d.month_name
    FROM fact_encounters f
    JOIN dim_hospital h ON f.hospital_key = h.hospital_key
    JOIN dim_date d ON f.date_key = d.date_key
),
star_hdx AS (
    SELECT s.*, dx.measure_name, dx.category
    FROM star_hd s JOIN dim_diagnosis dx ON s.diagnosis_key = dx.diagnosis_key
),
star_h AS (
    SELECT f.*, h.hospital_name, h.state, h.region, h.hospital_type
    FROM fact_encounters f JOIN dim_hospital h ON f.hospital_key = h.hospital_key
)
