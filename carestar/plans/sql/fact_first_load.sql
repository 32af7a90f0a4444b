-- uses: star
SELECT * FROM fact_encounters
