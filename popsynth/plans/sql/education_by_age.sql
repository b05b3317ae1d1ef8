-- Education level shares within each adult age bracket per vintage.
a AS (
  SELECT state_code, year, PWGTP,
    CASE WHEN AGEP > 18 AND AGEP <= 25 THEN '18-24' WHEN AGEP > 25 AND AGEP <= 30 THEN '25-29'
         WHEN AGEP > 30 AND AGEP <= 35 THEN '30-34' WHEN AGEP > 35 AND AGEP <= 40 THEN '35-39'
         WHEN AGEP > 40 AND AGEP <= 45 THEN '40-44' WHEN AGEP > 45 AND AGEP <= 50 THEN '45-49'
         WHEN AGEP > 50 AND AGEP <= 55 THEN '50-54' WHEN AGEP > 55 AND AGEP <= 60 THEN '55-59'
         WHEN AGEP > 60 AND AGEP <= 65 THEN '60-64' WHEN AGEP > 65 AND AGEP <= 75 THEN '65-74'
         WHEN AGEP > 75 AND AGEP <= 100 THEN '75+' END AS age_bracket,
    CASE WHEN SCHL <= 15 THEN 'no_hs_diploma' WHEN SCHL <= 17 THEN 'hs_graduate'
         WHEN SCHL <= 19 THEN 'some_college' WHEN SCHL = 20 THEN 'associates'
         WHEN SCHL = 21 THEN 'bachelors' WHEN SCHL = 22 THEN 'masters'
         WHEN SCHL <= 24 THEN 'professional_doctorate' ELSE 'unknown' END AS education_level
  FROM p WHERE SCHL IS NOT NULL
),
g AS (
  SELECT state_code, year, age_bracket, education_level, sum(PWGTP) AS weighted_count
  FROM a WHERE age_bracket IS NOT NULL GROUP BY ALL
)
SELECT state_code, age_bracket, education_level,
  round_even(CAST(weighted_count AS DOUBLE) / nullif(CAST(sum(weighted_count) OVER (PARTITION BY state_code, year, age_bracket) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage,
  CAST(weighted_count AS BIGINT) AS weighted_count, year
FROM g
