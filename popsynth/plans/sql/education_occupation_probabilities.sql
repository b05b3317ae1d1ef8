-- Occupation major group shares within each education level of workers.
a AS (
  SELECT state_code, year, PWGTP, substr(CAST(OCCP AS VARCHAR), 1, 2) AS soc_major_group,
    CASE WHEN SCHL <= 15 THEN 'no_hs_diploma' WHEN SCHL <= 17 THEN 'hs_graduate'
         WHEN SCHL <= 19 THEN 'some_college' WHEN SCHL = 20 THEN 'associates'
         WHEN SCHL = 21 THEN 'bachelors' WHEN SCHL = 22 THEN 'masters'
         WHEN SCHL <= 24 THEN 'professional_doctorate' ELSE 'unknown' END AS education_level
  FROM p WHERE ESR IN (1, 2, 4, 5) AND OCCP IS NOT NULL AND SCHL IS NOT NULL
),
g AS (SELECT state_code, year, education_level, soc_major_group, sum(PWGTP) AS weighted_count FROM a GROUP BY ALL)
SELECT education_level, soc_major_group,
  round_even(CAST(weighted_count AS DOUBLE) / nullif(CAST(sum(weighted_count) OVER (PARTITION BY state_code, year, education_level) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage,
  CAST(weighted_count AS BIGINT) AS weighted_count, state_code, year AS pums_year, year AS bls_year
FROM g
