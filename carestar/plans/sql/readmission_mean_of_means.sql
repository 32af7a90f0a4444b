-- uses: star
name_means AS (
    SELECT state, year, hospital_name, avg(readmission_rate) AS nm FROM star_hd GROUP BY state, year, hospital_name
)
SELECT state, year, avg(nm) AS avg_readmission_rate, count(nm) AS hospital_names
FROM name_means GROUP BY state, year
