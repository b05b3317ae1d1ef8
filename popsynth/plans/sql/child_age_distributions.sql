-- Shares of children's age groups by householder age bracket (child weights).
j AS (
  SELECT c.state_code, c.year, c.PWGTP,
    CASE WHEN hh.AGEP > 17 AND hh.AGEP <= 29 THEN '18-29' WHEN hh.AGEP > 29 AND hh.AGEP <= 34 THEN '30-34'
         WHEN hh.AGEP > 34 AND hh.AGEP <= 39 THEN '35-39' WHEN hh.AGEP > 39 AND hh.AGEP <= 44 THEN '40-44'
         WHEN hh.AGEP > 44 AND hh.AGEP <= 49 THEN '45-49' WHEN hh.AGEP > 49 AND hh.AGEP <= 120 THEN '50+' END AS parent_age_bracket,
    CASE WHEN c.AGEP > -1 AND c.AGEP <= 2 THEN '0-2' WHEN c.AGEP > 2 AND c.AGEP <= 5 THEN '3-5'
         WHEN c.AGEP > 5 AND c.AGEP <= 10 THEN '6-10' WHEN c.AGEP > 10 AND c.AGEP <= 13 THEN '11-13'
         WHEN c.AGEP > 13 AND c.AGEP <= 17 THEN '14-17' END AS child_age_group
  FROM (SELECT * FROM p WHERE RELSHIPP IN (22, 23, 24)) c
  JOIN (SELECT * FROM p WHERE RELSHIPP = 20) hh USING (SERIALNO, state_code, year)
),
g AS (
  SELECT state_code, year, parent_age_bracket, child_age_group, sum(PWGTP) AS weight
  FROM j WHERE parent_age_bracket IS NOT NULL AND child_age_group IS NOT NULL GROUP BY ALL
)
SELECT state_code, parent_age_bracket, child_age_group,
  round_even(CAST(weight AS DOUBLE) / nullif(CAST(sum(weight) OVER (PARTITION BY state_code, year, parent_age_bracket) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage,
  CAST(weight AS BIGINT) AS weight, year
FROM g
