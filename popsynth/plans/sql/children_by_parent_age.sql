-- Shares of own-children counts by householder age bracket (unit weights).
j AS (
  SELECT h.state_code, h.year, h.WGTP, h.NOC AS num_children,
    CASE WHEN x.AGEP > 17 AND x.AGEP <= 24 THEN '18-24' WHEN x.AGEP > 24 AND x.AGEP <= 29 THEN '25-29'
         WHEN x.AGEP > 29 AND x.AGEP <= 34 THEN '30-34' WHEN x.AGEP > 34 AND x.AGEP <= 39 THEN '35-39'
         WHEN x.AGEP > 39 AND x.AGEP <= 44 THEN '40-44' WHEN x.AGEP > 44 AND x.AGEP <= 49 THEN '45-49'
         WHEN x.AGEP > 49 AND x.AGEP <= 120 THEN '50+' END AS parent_age_bracket
  FROM h JOIN (SELECT * FROM p WHERE RELSHIPP = 20) x USING (SERIALNO, state_code, year)
),
g AS (
  SELECT state_code, year, parent_age_bracket, num_children, sum(WGTP) AS weight
  FROM j WHERE parent_age_bracket IS NOT NULL AND num_children IS NOT NULL GROUP BY ALL
)
SELECT state_code, parent_age_bracket, num_children,
  round_even(CAST(weight AS DOUBLE) / nullif(CAST(sum(weight) OVER (PARTITION BY state_code, year, parent_age_bracket) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage,
  CAST(weight AS BIGINT) AS weight, year
FROM g
