-- Weighted mean, plain median and weight of retirement income by age bracket.
a AS (
  SELECT state_code, year, PWGTP, RETP AS amount,
    CASE WHEN AGEP > 54 AND AGEP <= 61 THEN '55-61' WHEN AGEP > 61 AND AGEP <= 64 THEN '62-64'
         WHEN AGEP > 64 AND AGEP <= 69 THEN '65-69' WHEN AGEP > 69 AND AGEP <= 74 THEN '70-74'
         WHEN AGEP > 74 AND AGEP <= 120 THEN '75+' END AS age_bracket
  FROM p WHERE RETP > 0
)
SELECT state_code, age_bracket,
  CAST(sum(amount * PWGTP) AS DOUBLE) / nullif(CAST(sum(PWGTP) AS DOUBLE), 0) AS mean_amount,
  CAST(median(amount) AS DOUBLE) AS median_amount, CAST(sum(PWGTP) AS BIGINT) AS weight, year
FROM a WHERE age_bracket IS NOT NULL GROUP BY state_code, year, age_bracket
