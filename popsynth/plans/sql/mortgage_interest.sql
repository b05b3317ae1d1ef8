-- Estimated yearly mortgage interest (MRGP * 12 * 0.7) by income bracket.
a AS (
  SELECT state_code, year, WGTP, MRGP, CAST(MRGP AS DOUBLE) * 12.0 * 0.7 AS amount,
    CASE WHEN HINCP > 0 AND HINCP <= 25000 THEN '<$25K' WHEN HINCP > 25000 AND HINCP <= 50000 THEN '$25-50K'
         WHEN HINCP > 50000 AND HINCP <= 75000 THEN '$50-75K' WHEN HINCP > 75000 AND HINCP <= 100000 THEN '$75-100K'
         WHEN HINCP > 100000 AND HINCP <= 150000 THEN '$100-150K' WHEN HINCP > 150000 AND HINCP <= 200000 THEN '$150-200K'
         WHEN HINCP > 200000 THEN '$200K+' END AS income_bracket
  FROM h WHERE TEN = 1 AND MRGP > 0
)
SELECT state_code, income_bracket,
  sum(amount * WGTP) / nullif(CAST(sum(WGTP) AS DOUBLE), 0) AS mean_amount,
  CAST(median(amount) AS DOUBLE) AS median_amount, CAST(sum(WGTP) AS BIGINT) AS weight, year
FROM a WHERE income_bracket IS NOT NULL GROUP BY state_code, year, income_bracket
