-- uses: star
SELECT 'vw_readmission_rate' AS dataset, count(*) AS row_count FROM (
    SELECT 1 FROM star_hdx WHERE category = 'Readmission'
    GROUP BY hospital_name, state, region, year, month_name, quarter)
UNION ALL
SELECT 'vw_avg_los', count(*) FROM (
    SELECT 1 FROM star_hdx GROUP BY hospital_name, state, hospital_type, measure_name, year, quarter)
UNION ALL
SELECT 'vw_cauti_index', count(*) FROM (
    SELECT 1 FROM star_hdx WHERE category = 'Infection' GROUP BY hospital_name, state, region, year, month_name)
UNION ALL
SELECT 'vw_encounter_volume', count(*) FROM (
    SELECT 1 FROM star_hd GROUP BY hospital_name, state, region, hospital_type, year, month, month_name, quarter)
UNION ALL
SELECT 'dim_hospital', count(*) FROM dim_hospital
UNION ALL
SELECT 'dim_date', count(*) FROM dim_date
