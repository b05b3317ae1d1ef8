-- Tenure shares within each (householder age, income) cell per vintage.
a AS (
  SELECT state_code, year, WGTP,
    CASE WHEN HHLDRAGEP > 0 AND HHLDRAGEP <= 25 THEN '<25' WHEN HHLDRAGEP > 25 AND HHLDRAGEP <= 35 THEN '25-34'
         WHEN HHLDRAGEP > 35 AND HHLDRAGEP <= 45 THEN '35-44' WHEN HHLDRAGEP > 45 AND HHLDRAGEP <= 55 THEN '45-54'
         WHEN HHLDRAGEP > 55 AND HHLDRAGEP <= 65 THEN '55-64' WHEN HHLDRAGEP > 65 AND HHLDRAGEP <= 100 THEN '65+' END AS age_bracket,
    CASE WHEN coalesce(HINCP, 0) <= 25000 THEN '<$25K' WHEN coalesce(HINCP, 0) <= 50000 THEN '$25-50K'
         WHEN coalesce(HINCP, 0) <= 75000 THEN '$50-75K' WHEN coalesce(HINCP, 0) <= 100000 THEN '$75-100K'
         WHEN coalesce(HINCP, 0) <= 150000 THEN '$100-150K' ELSE '$150K+' END AS income_bracket,
    CASE TEN WHEN 1 THEN 'owner_with_mortgage' WHEN 2 THEN 'owner_free_clear' ELSE 'renter' END AS tenure
  FROM h WHERE TEN IN (1, 2, 3, 4)
),
g AS (
  SELECT state_code, year, age_bracket, income_bracket, tenure, sum(WGTP) AS weighted_count
  FROM a WHERE age_bracket IS NOT NULL GROUP BY ALL
)
SELECT state_code, age_bracket, income_bracket, tenure,
  round_even(CAST(weighted_count AS DOUBLE) / nullif(CAST(sum(weighted_count) OVER (PARTITION BY state_code, year, age_bracket, income_bracket) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage,
  CAST(weighted_count AS BIGINT) AS weighted_count, year
FROM g
