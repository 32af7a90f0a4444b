-- Sentinel cells per feed, text column and sentinel value.
WITH cells AS (
    SELECT 'hospital_general' AS feed, 'provider_id' AS column_name, provider_id AS cell FROM hospital_general
    UNION ALL
    SELECT 'hospital_general' AS feed, 'hospital_name' AS column_name, hospital_name AS cell FROM hospital_general
    UNION ALL
    SELECT 'hospital_general' AS feed, 'address' AS column_name, address AS cell FROM hospital_general
    UNION ALL
    SELECT 'hospital_general' AS feed, 'city' AS column_name, city AS cell FROM hospital_general
    UNION ALL
    SELECT 'hospital_general' AS feed, 'state' AS column_name, state AS cell FROM hospital_general
    UNION ALL
    SELECT 'hospital_general' AS feed, 'zip_code' AS column_name, zip_code AS cell FROM hospital_general
    UNION ALL
    SELECT 'hospital_general' AS feed, 'county_name' AS column_name, county_name AS cell FROM hospital_general
    UNION ALL
    SELECT 'hospital_general' AS feed, 'phone_number' AS column_name, phone_number AS cell FROM hospital_general
    UNION ALL
    SELECT 'hospital_general' AS feed, 'hospital_type' AS column_name, hospital_type AS cell FROM hospital_general
    UNION ALL
    SELECT 'hospital_general' AS feed, 'hospital_ownership' AS column_name, hospital_ownership AS cell FROM hospital_general
    UNION ALL
    SELECT 'hospital_general' AS feed, 'emergency_services' AS column_name, emergency_services AS cell FROM hospital_general
    UNION ALL
    SELECT 'complications_deaths' AS feed, 'provider_id' AS column_name, provider_id AS cell FROM complications_deaths
    UNION ALL
    SELECT 'complications_deaths' AS feed, 'measure_id' AS column_name, measure_id AS cell FROM complications_deaths
    UNION ALL
    SELECT 'complications_deaths' AS feed, 'measure_name' AS column_name, measure_name AS cell FROM complications_deaths
    UNION ALL
    SELECT 'complications_deaths' AS feed, 'compared_to_national' AS column_name, compared_to_national AS cell FROM complications_deaths
    UNION ALL
    SELECT 'complications_deaths' AS feed, 'lower_estimate' AS column_name, lower_estimate AS cell FROM complications_deaths
    UNION ALL
    SELECT 'complications_deaths' AS feed, 'higher_estimate' AS column_name, higher_estimate AS cell FROM complications_deaths
    UNION ALL
    SELECT 'complications_deaths' AS feed, 'score' AS column_name, score AS cell FROM complications_deaths
    UNION ALL
    SELECT 'complications_deaths' AS feed, 'sample' AS column_name, sample AS cell FROM complications_deaths
    UNION ALL
    SELECT 'complications_deaths' AS feed, 'footnote' AS column_name, footnote AS cell FROM complications_deaths
    UNION ALL
    SELECT 'complications_deaths' AS feed, 'start_date' AS column_name, start_date AS cell FROM complications_deaths
    UNION ALL
    SELECT 'complications_deaths' AS feed, 'end_date' AS column_name, end_date AS cell FROM complications_deaths
    UNION ALL
    SELECT 'complications_deaths' AS feed, 'los_days' AS column_name, los_days AS cell FROM complications_deaths
)
SELECT feed, column_name, cell AS sentinel, count(*) AS cells
FROM cells
WHERE cell IN ('Not Available', 'N/A', '')
GROUP BY feed, column_name, cell
