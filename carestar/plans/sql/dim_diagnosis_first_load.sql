-- uses: star
SELECT * FROM dim_diagnosis
