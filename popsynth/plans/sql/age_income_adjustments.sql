-- Weighted median wage per age bracket and its ratio to the vintage's plain median.
e AS (
  SELECT state_code, year, PWGTP, WAGP,
    CASE WHEN AGEP > 18 AND AGEP <= 25 THEN '18-24' WHEN AGEP > 25 AND AGEP <= 30 THEN '25-29'
         WHEN AGEP > 30 AND AGEP <= 35 THEN '30-34' WHEN AGEP > 35 AND AGEP <= 40 THEN '35-39'
         WHEN AGEP > 40 AND AGEP <= 45 THEN '40-44' WHEN AGEP > 45 AND AGEP <= 50 THEN '45-49'
         WHEN AGEP > 50 AND AGEP <= 55 THEN '50-54' WHEN AGEP > 55 AND AGEP <= 60 THEN '55-59'
         WHEN AGEP > 60 AND AGEP <= 65 THEN '60-64' WHEN AGEP > 65 AND AGEP <= 75 THEN '65-74'
         WHEN AGEP > 75 AND AGEP <= 100 THEN '75+' END AS age_bracket
  FROM p WHERE ESR IN (1, 2) AND WAGP > 0 AND AGEP >= 18
),
overall AS (SELECT state_code, year, median(WAGP) AS overall_median FROM e GROUP BY ALL),
labels(age_bracket) AS (VALUES ('18-24'),('25-29'),('30-34'),('35-39'),('40-44'),('45-49'),('50-54'),('55-59'),('60-64'),('65-74'),('75+')),
vw AS (SELECT state_code, year, age_bracket, WAGP, sum(PWGTP) AS w FROM e WHERE age_bracket IS NOT NULL GROUP BY ALL),
cum AS (
  SELECT *, sum(w) OVER (PARTITION BY state_code, year, age_bracket ORDER BY WAGP ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
            sum(w) OVER (PARTITION BY state_code, year, age_bracket) AS tw
  FROM vw
),
med AS (SELECT state_code, year, age_bracket, min(WAGP) FILTER (WHERE 2 * cw >= tw) AS median_wage, sum(w) AS weighted_count FROM cum GROUP BY ALL)
SELECT l.age_bracket, CAST(coalesce(m.median_wage, 0) AS BIGINT) AS median_wage,
  round_even(CAST(coalesce(m.median_wage, 0) AS DOUBLE) / o.overall_median * 1000, 0) / 1000 AS income_multiplier,
  CAST(coalesce(m.weighted_count, 0) AS BIGINT) AS weighted_count,
  o.state_code, o.year AS pums_year, o.year AS bls_year
FROM overall o CROSS JOIN labels l
LEFT JOIN med m ON m.state_code = o.state_code AND m.year = o.year AND m.age_bracket = l.age_bracket
