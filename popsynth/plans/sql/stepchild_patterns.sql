-- Mix of own and step children among units with stepchildren.
c AS (
  SELECT SERIALNO, state_code, year,
         count(*) FILTER (WHERE RELSHIPP IN (22, 23)) AS bio,
         count(*) FILTER (WHERE RELSHIPP = 24) AS step
  FROM p GROUP BY ALL HAVING count(*) FILTER (WHERE RELSHIPP = 24) > 0
),
u AS (
  SELECT h.state_code, h.year, h.WGTP, bio + step AS kids,
    CASE WHEN bio = 0 AND step = 1 THEN 'only_step_1' WHEN bio = 0 THEN 'only_step_2plus'
         WHEN bio = 1 AND step = 1 THEN 'bio_1_step_1' WHEN bio >= 2 AND step = 1 THEN 'bio_2plus_step_1'
         WHEN bio = 1 THEN 'bio_1_step_2plus' ELSE 'bio_2plus_step_2plus' END AS pattern
  FROM c JOIN h USING (SERIALNO, state_code, year)
),
g AS (SELECT state_code, year, pattern, sum(WGTP) AS weighted_count, avg(kids) AS avg_total_children FROM u GROUP BY ALL)
SELECT state_code, pattern,
  round_even(CAST(weighted_count AS DOUBLE) / nullif(CAST(sum(weighted_count) OVER (PARTITION BY state_code, year) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage,
  CAST(weighted_count AS BIGINT) AS weighted_count, CAST(avg_total_children AS DOUBLE) AS avg_total_children, year
FROM g
