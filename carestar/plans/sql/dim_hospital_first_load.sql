-- uses: star
SELECT * FROM dim_hospital
