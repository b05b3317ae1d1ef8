-- Weighted share of employed workers with self-employment income by major group.
a AS (
  SELECT state_code, year, PWGTP, substr(CAST(OCCP AS VARCHAR), 1, 2) AS soc_major, coalesce(SEMP, 0) > 0 AS se
  FROM p WHERE ESR IN (1, 2) AND OCCP IS NOT NULL
),
g AS (SELECT state_code, year, soc_major, sum(CASE WHEN se THEN PWGTP ELSE 0 END) AS se_w, sum(PWGTP) AS total_weighted FROM a GROUP BY ALL)
SELECT soc_major,
  round_even(CAST(se_w AS DOUBLE) / nullif(CAST(total_weighted AS DOUBLE), 0) * 100 * 100, 0) / 100 AS se_probability,
  CAST(total_weighted AS BIGINT) AS total_weighted, state_code, year AS pums_year, year AS bls_year
FROM g
