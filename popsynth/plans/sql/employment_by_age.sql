-- Employment status shares of adults within (age bracket, sex) per vintage.
a AS (
  SELECT state_code, year, PWGTP,
    CASE WHEN AGEP > 17 AND AGEP <= 24 THEN '18-24' WHEN AGEP > 24 AND AGEP <= 34 THEN '25-34'
         WHEN AGEP > 34 AND AGEP <= 44 THEN '35-44' WHEN AGEP > 44 AND AGEP <= 54 THEN '45-54'
         WHEN AGEP > 54 AND AGEP <= 64 THEN '55-64' WHEN AGEP > 64 AND AGEP <= 120 THEN '65+' END AS age_bracket,
    CASE SEX WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex,
    CASE WHEN ESR IN (1, 2) THEN 'employed' WHEN ESR = 3 THEN 'unemployed'
         WHEN ESR IN (4, 5) THEN 'armed_forces' WHEN ESR = 6 THEN 'not_in_labor_force' END AS employment_status
  FROM p WHERE AGEP >= 18
),
g AS (
  SELECT state_code, year, age_bracket, sex, employment_status, sum(PWGTP) AS weight
  FROM a WHERE age_bracket IS NOT NULL AND sex IS NOT NULL AND employment_status IS NOT NULL
  GROUP BY ALL
)
SELECT state_code, age_bracket, sex, employment_status,
  round_even(CAST(weight AS DOUBLE) / nullif(CAST(sum(weight) OVER (PARTITION BY state_code, year, age_bracket, sex) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage,
  CAST(weight AS BIGINT) AS weight, year
FROM g
