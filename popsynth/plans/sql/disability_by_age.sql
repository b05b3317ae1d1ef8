-- Weighted disability rate by age bracket per vintage.
a AS (
  SELECT state_code, year, PWGTP, DIS,
    CASE WHEN AGEP > 0 AND AGEP <= 18 THEN '<18' WHEN AGEP > 18 AND AGEP <= 25 THEN '18-24'
         WHEN AGEP > 25 AND AGEP <= 35 THEN '25-34' WHEN AGEP > 35 AND AGEP <= 45 THEN '35-44'
         WHEN AGEP > 45 AND AGEP <= 55 THEN '45-54' WHEN AGEP > 55 AND AGEP <= 65 THEN '55-64'
         WHEN AGEP > 65 AND AGEP <= 75 THEN '65-74' WHEN AGEP > 75 AND AGEP <= 100 THEN '75+' END AS age_bracket
  FROM p WHERE DIS IS NOT NULL
),
g AS (
  SELECT state_code, year, age_bracket, sum(CASE WHEN DIS = 1 THEN PWGTP ELSE 0 END) AS dis_w,
         sum(PWGTP) AS total_weighted
  FROM a WHERE age_bracket IS NOT NULL GROUP BY ALL
)
SELECT state_code, age_bracket,
  round_even(CAST(dis_w AS DOUBLE) / nullif(CAST(total_weighted AS DOUBLE), 0) * 100 * 100, 0) / 100 AS disability_percentage,
  CAST(total_weighted AS BIGINT) AS total_weighted, year
FROM g
