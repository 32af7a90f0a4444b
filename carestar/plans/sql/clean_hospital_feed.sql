-- uses: star
SELECT * FROM hosp_clean
