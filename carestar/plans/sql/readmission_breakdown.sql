-- uses: star
year_names AS (SELECT year, hospital_name, avg(readmission_rate) AS nm FROM star_hd GROUP BY year, hospital_name),
state_names AS (SELECT state, hospital_name, avg(readmission_rate) AS nm FROM star_hd GROUP BY state, hospital_name)
SELECT 'year' AS grain, year, CAST(NULL AS VARCHAR) AS state, CAST(NULL AS VARCHAR) AS hospital_name,
    avg(nm) AS avg_readmission_rate
FROM year_names GROUP BY year
UNION ALL
SELECT 'state', CAST(NULL AS INTEGER), state, CAST(NULL AS VARCHAR), avg(nm) FROM state_names GROUP BY state
UNION ALL
SELECT 'hospital', CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), hospital_name, avg(readmission_rate)
FROM star_hd GROUP BY hospital_name
