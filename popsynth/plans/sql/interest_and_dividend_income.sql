-- Weighted share of positive interest/dividend income per amount bracket.
a AS (
  SELECT state_code, year, PWGTP,
    CASE WHEN INTP > 0 AND INTP <= 500 THEN '$1-500' WHEN INTP > 500 AND INTP <= 2000 THEN '$500-2K'
         WHEN INTP > 2000 AND INTP <= 5000 THEN '$2K-5K' WHEN INTP > 5000 AND INTP <= 10000 THEN '$5K-10K'
         WHEN INTP > 10000 AND INTP <= 20000 THEN '$10K-20K' WHEN INTP > 20000 THEN '$20K+' END AS income_bracket
  FROM p WHERE INTP > 0
),
g AS (SELECT state_code, year, income_bracket, sum(PWGTP) AS weight FROM a WHERE income_bracket IS NOT NULL GROUP BY ALL)
SELECT state_code, income_bracket,
  round_even(CAST(weight AS DOUBLE) / nullif(CAST(sum(weight) OVER (PARTITION BY state_code, year) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage,
  CAST(weight AS BIGINT) AS weight, year
FROM g
