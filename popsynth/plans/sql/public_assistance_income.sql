-- Public-assistance brackets: weighted shares, plain mean and median.
a AS (
  SELECT state_code, year, PWGTP, PAP,
    CASE WHEN PAP > 0 AND PAP <= 1000 THEN '<$1K' WHEN PAP > 1000 AND PAP <= 2000 THEN '$1-2K'
         WHEN PAP > 2000 AND PAP <= 3000 THEN '$2-3K' WHEN PAP > 3000 AND PAP <= 5000 THEN '$3-5K'
         WHEN PAP > 5000 AND PAP <= 10000 THEN '$5-10K' WHEN PAP > 10000 AND PAP <= 15000 THEN '$10-15K'
         WHEN PAP > 15000 THEN '$15K+' END AS income_bracket
  FROM p WHERE PAP > 0
),
g AS (
  SELECT state_code, year, income_bracket, sum(PWGTP) AS weighted_count,
         avg(PAP) AS mean_amount, median(PAP) AS median_amount
  FROM a WHERE income_bracket IS NOT NULL GROUP BY ALL
)
SELECT state_code, income_bracket,
  round_even(CAST(weighted_count AS DOUBLE) / nullif(CAST(sum(weighted_count) OVER (PARTITION BY state_code, year) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage,
  CAST(mean_amount AS DOUBLE) AS mean_amount, CAST(median_amount AS DOUBLE) AS median_amount,
  CAST(weighted_count AS BIGINT) AS weighted_count, year
FROM g
