-- Other-income brackets by numeric ESR: weighted shares, plain mean and median.
a AS (
  SELECT state_code, year, PWGTP, ESR AS employment_status, OIP,
    CASE WHEN OIP > 0 AND OIP <= 2500 THEN '<$2.5K' WHEN OIP > 2500 AND OIP <= 5000 THEN '$2.5-5K'
         WHEN OIP > 5000 AND OIP <= 10000 THEN '$5-10K' WHEN OIP > 10000 AND OIP <= 15000 THEN '$10-15K'
         WHEN OIP > 15000 AND OIP <= 20000 THEN '$15-20K' WHEN OIP > 20000 AND OIP <= 30000 THEN '$20-30K'
         WHEN OIP > 30000 AND OIP <= 50000 THEN '$30-50K' WHEN OIP > 50000 THEN '$50K+' END AS income_bracket
  FROM p WHERE OIP > 0 AND ESR IS NOT NULL
),
g AS (
  SELECT state_code, year, employment_status, income_bracket, sum(PWGTP) AS weighted_count,
         avg(OIP) AS mean_amount, median(OIP) AS median_amount
  FROM a WHERE income_bracket IS NOT NULL GROUP BY ALL
)
SELECT state_code, employment_status, income_bracket,
  round_even(CAST(weighted_count AS DOUBLE) / nullif(CAST(sum(weighted_count) OVER (PARTITION BY state_code, year, employment_status) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage,
  CAST(mean_amount AS DOUBLE) AS mean_amount, CAST(median_amount AS DOUBLE) AS median_amount,
  CAST(weighted_count AS BIGINT) AS weighted_count, year
FROM g
