-- Household-pattern shares fitted anew from the rows landed by the end of each month.
hm AS (SELECT *, CAST(date_trunc('month', received_at) AS DATE) AS landed FROM h),
pm AS (SELECT *, CAST(date_trunc('month', received_at) AS DATE) AS landed FROM p),
months AS (
  SELECT state_code, year, landed AS as_of_month FROM hm
  UNION SELECT state_code, year, landed FROM pm
),
roles AS (
  SELECT SERIALNO, state_code, year, as_of_month,
         count(*) FILTER (WHERE RELSHIPP = 24) AS r24,
         count(*) FILTER (WHERE RELSHIPP = 26) AS r26,
         count(*) FILTER (WHERE RELSHIPP = 27) AS r27,
         count(*) FILTER (WHERE RELSHIPP = 33) AS r33
  FROM pm JOIN months USING (state_code, year) WHERE landed <= as_of_month GROUP BY ALL
),
u AS (
  SELECT state_code, year, as_of_month, WGTP,
    CASE
      WHEN coalesce(HHT = 1 AND NOC = 0, false) THEN 'married_couple_no_children'
      WHEN coalesce(HHT = 1 AND NOC > 0 AND r24 = 0, false) THEN 'married_couple_with_children'
      WHEN coalesce(HHT = 1 AND r24 > 0, false) THEN 'blended_family'
      WHEN coalesce(HHT IN (2, 3) AND NOC > 0, false) THEN 'single_parent'
      WHEN coalesce(r27 > 0, false) OR coalesce(r26 > 0, false) THEN 'multigenerational'
      WHEN coalesce(r33 > 0, false) THEN 'unmarried_partners'
      ELSE 'single_adult' END AS pattern
  FROM hm JOIN months USING (state_code, year)
  LEFT JOIN roles USING (SERIALNO, state_code, year, as_of_month)
  WHERE landed <= as_of_month
),
g AS (
  SELECT state_code, year, as_of_month, pattern, CAST(sum(WGTP) AS BIGINT) AS weight FROM u GROUP BY ALL
),
s AS (
  SELECT *, round_even(CAST(weight AS DOUBLE) / nullif(CAST(sum(weight) OVER (
      PARTITION BY state_code, year, as_of_month) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage
  FROM g
),
n AS (
  SELECT *, lag(as_of_month) OVER (PARTITION BY state_code, year ORDER BY as_of_month) AS previous FROM months
)
SELECT s.state_code, s.year, s.as_of_month, s.pattern, s.weight, s.percentage,
  round_even((s.percentage - b.percentage) * 100, 0) / 100 AS change
FROM s JOIN n USING (state_code, year, as_of_month)
LEFT JOIN s b ON b.state_code = s.state_code AND b.year = s.year
  AND b.as_of_month = n.previous AND b.pattern = s.pattern
