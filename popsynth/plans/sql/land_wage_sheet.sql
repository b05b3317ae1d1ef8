-- The wage sheet with every measure parsed to a number; marks become null.
SELECT AREA_TITLE, OCC_CODE, OCC_TITLE, O_GROUP,
  CASE WHEN regexp_full_match(TOT_EMP, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TOT_EMP AS DOUBLE) END AS TOT_EMP,
  CASE WHEN regexp_full_match(EMP_PRSE, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(EMP_PRSE AS DOUBLE) END AS EMP_PRSE,
  CASE WHEN regexp_full_match(H_MEAN, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(H_MEAN AS DOUBLE) END AS H_MEAN,
  CASE WHEN regexp_full_match(A_MEAN, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A_MEAN AS DOUBLE) END AS A_MEAN,
  CASE WHEN regexp_full_match(MEAN_PRSE, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(MEAN_PRSE AS DOUBLE) END AS MEAN_PRSE,
  CASE WHEN regexp_full_match(H_PCT10, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(H_PCT10 AS DOUBLE) END AS H_PCT10,
  CASE WHEN regexp_full_match(H_PCT25, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(H_PCT25 AS DOUBLE) END AS H_PCT25,
  CASE WHEN regexp_full_match(H_MEDIAN, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(H_MEDIAN AS DOUBLE) END AS H_MEDIAN,
  CASE WHEN regexp_full_match(H_PCT75, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(H_PCT75 AS DOUBLE) END AS H_PCT75,
  CASE WHEN regexp_full_match(H_PCT90, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(H_PCT90 AS DOUBLE) END AS H_PCT90,
  CASE WHEN regexp_full_match(A_PCT10, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A_PCT10 AS DOUBLE) END AS A_PCT10,
  CASE WHEN regexp_full_match(A_PCT25, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A_PCT25 AS DOUBLE) END AS A_PCT25,
  CASE WHEN regexp_full_match(A_MEDIAN, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A_MEDIAN AS DOUBLE) END AS A_MEDIAN,
  CASE WHEN regexp_full_match(A_PCT75, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A_PCT75 AS DOUBLE) END AS A_PCT75,
  CASE WHEN regexp_full_match(A_PCT90, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A_PCT90 AS DOUBLE) END AS A_PCT90,
  year
FROM wage_sheet
