-- uses: star
SELECT PROVIDER_ID, MEASURE_ID, MEASURE_NAME, COMPARED_TO_NATIONAL, LOWER_ESTIMATE, HIGHER_ESTIMATE,
    SCORE, SAMPLE, FOOTNOTE, START_DATE, END_DATE, LOS_DAYS, FETCHED_AT
FROM meas_clean
