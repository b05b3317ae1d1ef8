-- Age shares of adult children living with a householder per vintage.
a AS (
  SELECT state_code, year, PWGTP,
    CASE WHEN AGEP > 18 AND AGEP <= 21 THEN '18-20' WHEN AGEP > 21 AND AGEP <= 24 THEN '21-23'
         WHEN AGEP > 24 AND AGEP <= 29 THEN '24-28' WHEN AGEP > 29 AND AGEP <= 34 THEN '29-33'
         WHEN AGEP > 34 AND AGEP <= 100 THEN '34+' END AS age_bracket
  FROM p WHERE RELSHIPP IN (22, 23, 24, 36) AND AGEP >= 18
),
g AS (SELECT state_code, year, age_bracket, sum(PWGTP) AS weighted_count FROM a WHERE age_bracket IS NOT NULL GROUP BY ALL)
SELECT state_code, age_bracket,
  round_even(CAST(weighted_count AS DOUBLE) / nullif(CAST(sum(weighted_count) OVER (PARTITION BY state_code, year) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage,
  CAST(weighted_count AS BIGINT) AS weighted_count, year
FROM g
