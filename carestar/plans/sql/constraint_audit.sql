-- uses: star
SELECT 'dim_hospital' AS table_name, 'primary_key' AS rule, 'hospital_key' AS column_name, CAST((SELECT coalesce(sum(CASE WHEN hospital_key IS NULL OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT hospital_key, count(*) AS n FROM dim_hospital GROUP BY hospital_key)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'primary_key' AS rule, 'diagnosis_key' AS column_name, CAST((SELECT coalesce(sum(CASE WHEN diagnosis_key IS NULL OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT diagnosis_key, count(*) AS n FROM dim_diagnosis GROUP BY diagnosis_key)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'primary_key' AS rule, 'date_key' AS column_name, CAST((SELECT coalesce(sum(CASE WHEN date_key IS NULL OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT date_key, count(*) AS n FROM dim_date GROUP BY date_key)) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_encounters' AS table_name, 'primary_key' AS rule, 'encounter_key' AS column_name, CAST((SELECT coalesce(sum(CASE WHEN encounter_key IS NULL OR n > 1 THEN n ELSE 0 END), 0) FROM (SELECT encounter_key, count(*) AS n FROM fact_encounters GROUP BY encounter_key)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_hospital' AS table_name, 'unique' AS rule, 'provider_id' AS column_name, CAST((SELECT coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0) FROM (SELECT provider_id, count(*) AS n FROM dim_hospital WHERE provider_id IS NOT NULL GROUP BY provider_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_hospital' AS table_name, 'not_null' AS rule, 'provider_id' AS column_name, CAST((SELECT count(*) FROM dim_hospital WHERE provider_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'unique' AS rule, 'measure_id' AS column_name, CAST((SELECT coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0) FROM (SELECT measure_id, count(*) AS n FROM dim_diagnosis WHERE measure_id IS NOT NULL GROUP BY measure_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'not_null' AS rule, 'measure_id' AS column_name, CAST((SELECT count(*) FROM dim_diagnosis WHERE measure_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'unique' AS rule, 'full_date' AS column_name, CAST((SELECT coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0) FROM (SELECT full_date, count(*) AS n FROM dim_date WHERE full_date IS NOT NULL GROUP BY full_date)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null' AS rule, 'full_date' AS column_name, CAST((SELECT count(*) FROM dim_date WHERE full_date IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_encounters' AS table_name, 'foreign_key' AS rule, 'hospital_key' AS column_name, CAST((SELECT count(*) FROM fact_encounters f WHERE f.hospital_key IS NOT NULL AND f.hospital_key NOT IN (SELECT hospital_key FROM dim_hospital WHERE hospital_key IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_encounters' AS table_name, 'foreign_key' AS rule, 'diagnosis_key' AS column_name, CAST((SELECT count(*) FROM fact_encounters f WHERE f.diagnosis_key IS NOT NULL AND f.diagnosis_key NOT IN (SELECT diagnosis_key FROM dim_diagnosis WHERE diagnosis_key IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_encounters' AS table_name, 'foreign_key' AS rule, 'date_key' AS column_name, CAST((SELECT count(*) FROM fact_encounters f WHERE f.date_key IS NOT NULL AND f.date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_hospital' AS table_name, 'max_length' AS rule, 'provider_id' AS column_name, CAST((SELECT count(*) FROM dim_hospital WHERE length(provider_id) > 10) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_hospital' AS table_name, 'max_length' AS rule, 'hospital_name' AS column_name, CAST((SELECT count(*) FROM dim_hospital WHERE length(hospital_name) > 200) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_hospital' AS table_name, 'max_length' AS rule, 'address' AS column_name, CAST((SELECT count(*) FROM dim_hospital WHERE length(address) > 200) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_hospital' AS table_name, 'max_length' AS rule, 'city' AS column_name, CAST((SELECT count(*) FROM dim_hospital WHERE length(city) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_hospital' AS table_name, 'max_length' AS rule, 'state' AS column_name, CAST((SELECT count(*) FROM dim_hospital WHERE length(state) > 2) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_hospital' AS table_name, 'max_length' AS rule, 'zip_code' AS column_name, CAST((SELECT count(*) FROM dim_hospital WHERE length(zip_code) > 10) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_hospital' AS table_name, 'max_length' AS rule, 'county_name' AS column_name, CAST((SELECT count(*) FROM dim_hospital WHERE length(county_name) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_hospital' AS table_name, 'max_length' AS rule, 'region' AS column_name, CAST((SELECT count(*) FROM dim_hospital WHERE length(region) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_hospital' AS table_name, 'max_length' AS rule, 'hospital_type' AS column_name, CAST((SELECT count(*) FROM dim_hospital WHERE length(hospital_type) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_hospital' AS table_name, 'max_length' AS rule, 'hospital_ownership' AS column_name, CAST((SELECT count(*) FROM dim_hospital WHERE length(hospital_ownership) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'max_length' AS rule, 'measure_id' AS column_name, CAST((SELECT count(*) FROM dim_diagnosis WHERE length(measure_id) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'max_length' AS rule, 'measure_name' AS column_name, CAST((SELECT count(*) FROM dim_diagnosis WHERE length(measure_name) > 300) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'max_length' AS rule, 'category' AS column_name, CAST((SELECT count(*) FROM dim_diagnosis WHERE length(category) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_diagnosis' AS table_name, 'max_length' AS rule, 'sub_category' AS column_name, CAST((SELECT count(*) FROM dim_diagnosis WHERE length(sub_category) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'max_length' AS rule, 'month_name' AS column_name, CAST((SELECT count(*) FROM dim_date WHERE length(month_name) > 20) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'max_length' AS rule, 'day_name' AS column_name, CAST((SELECT count(*) FROM dim_date WHERE length(day_name) > 20) AS BIGINT) AS violations
