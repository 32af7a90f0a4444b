-- Records of readable landed pages: status 200 and a body that is a JSON object.
WITH good AS (
    SELECT page_id, dataset, body FROM feed_pages
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END
),
records AS (
    SELECT page_id, dataset, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS rec
    FROM good
    WHERE json_type(json_extract(body, '$.results')) = 'ARRAY'
),
keyed AS (
    SELECT page_id, dataset, rec, json_keys(rec) AS ks FROM records
),
picked AS (
    SELECT page_id, dataset,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'PROVIDER_ID')[1] || '"') AS PROVIDER_ID,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'HOSPITAL_NAME')[1] || '"') AS HOSPITAL_NAME,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'ADDRESS')[1] || '"') AS ADDRESS,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'CITY')[1] || '"') AS CITY,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'STATE')[1] || '"') AS STATE,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'ZIP_CODE')[1] || '"') AS ZIP_CODE,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'COUNTY_NAME')[1] || '"') AS COUNTY_NAME,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'HOSPITAL_TYPE')[1] || '"') AS HOSPITAL_TYPE,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'HOSPITAL_OWNERSHIP')[1] || '"') AS HOSPITAL_OWNERSHIP,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'MEASURE_ID')[1] || '"') AS MEASURE_ID,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'MEASURE_NAME')[1] || '"') AS MEASURE_NAME,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'SCORE')[1] || '"') AS score_text,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'SAMPLE')[1] || '"') AS sample_text,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'START_DATE')[1] || '"') AS START_DATE,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'END_DATE')[1] || '"') AS END_DATE,
        json_extract_string(rec, '$."' || list_filter(ks, lambda k: upper(regexp_replace(k, '[ -]', '_', 'g')) = 'FOOTNOTE')[1] || '"') AS FOOTNOTE
    FROM keyed
),
nulled AS (
    SELECT page_id, dataset,
        CASE WHEN PROVIDER_ID IN ('Not Available', 'N/A', '') THEN NULL ELSE PROVIDER_ID END AS PROVIDER_ID,
        CASE WHEN HOSPITAL_NAME IN ('Not Available', 'N/A', '') THEN NULL ELSE HOSPITAL_NAME END AS HOSPITAL_NAME,
        CASE WHEN ADDRESS IN ('Not Available', 'N/A', '') THEN NULL ELSE ADDRESS END AS ADDRESS,
        CASE WHEN CITY IN ('Not Available', 'N/A', '') THEN NULL ELSE CITY END AS CITY,
        CASE WHEN STATE IN ('Not Available', 'N/A', '') THEN NULL ELSE STATE END AS STATE,
        CASE WHEN ZIP_CODE IN ('Not Available', 'N/A', '') THEN NULL ELSE ZIP_CODE END AS ZIP_CODE,
        CASE WHEN COUNTY_NAME IN ('Not Available', 'N/A', '') THEN NULL ELSE COUNTY_NAME END AS COUNTY_NAME,
        CASE WHEN HOSPITAL_TYPE IN ('Not Available', 'N/A', '') THEN NULL ELSE HOSPITAL_TYPE END AS HOSPITAL_TYPE,
        CASE WHEN HOSPITAL_OWNERSHIP IN ('Not Available', 'N/A', '') THEN NULL ELSE HOSPITAL_OWNERSHIP END AS HOSPITAL_OWNERSHIP,
        CASE WHEN MEASURE_ID IN ('Not Available', 'N/A', '') THEN NULL ELSE MEASURE_ID END AS MEASURE_ID,
        CASE WHEN MEASURE_NAME IN ('Not Available', 'N/A', '') THEN NULL ELSE MEASURE_NAME END AS MEASURE_NAME,
        CASE WHEN score_text IN ('Not Available', 'N/A', '') THEN NULL ELSE score_text END AS score_text,
        CASE WHEN sample_text IN ('Not Available', 'N/A', '') THEN NULL ELSE sample_text END AS sample_text,
        CASE WHEN START_DATE IN ('Not Available', 'N/A', '') THEN NULL ELSE START_DATE END AS START_DATE,
        CASE WHEN END_DATE IN ('Not Available', 'N/A', '') THEN NULL ELSE END_DATE END AS END_DATE,
        CASE WHEN FOOTNOTE IN ('Not Available', 'N/A', '') THEN NULL ELSE FOOTNOTE END AS FOOTNOTE
    FROM picked
),
numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(score_text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(regexp_replace(score_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS score_value,
        CASE WHEN regexp_full_match(sample_text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(regexp_replace(sample_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sample_value
    FROM nulled
)
SELECT page_id, dataset, PROVIDER_ID, HOSPITAL_NAME, ADDRESS, CITY, STATE, ZIP_CODE, COUNTY_NAME,
    HOSPITAL_TYPE, HOSPITAL_OWNERSHIP, MEASURE_ID, MEASURE_NAME,
    CASE WHEN isfinite(score_value) THEN score_value END AS SCORE,
    CASE WHEN isfinite(sample_value) THEN sample_value END AS SAMPLE,
    START_DATE, END_DATE, FOOTNOTE
FROM numbers
