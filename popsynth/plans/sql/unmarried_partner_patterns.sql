-- Mix of unmarried-partner household types with mean adults and children.
c AS (
  SELECT SERIALNO, state_code, year,
         count(*) FILTER (WHERE AGEP >= 18) AS adults,
         count(*) FILTER (WHERE AGEP < 18) AS children,
         count(*) FILTER (WHERE RELSHIPP IN (22, 23)) AS own,
         count(*) FILTER (WHERE RELSHIPP = 24) AS step,
         count(*) FILTER (WHERE RELSHIPP IN (25, 30, 34)) AS other
  FROM p GROUP BY ALL HAVING count(*) FILTER (WHERE RELSHIPP = 33) > 0
),
u AS (
  SELECT h.state_code, h.year, h.WGTP, adults, children,
    CASE WHEN children = 0 THEN 'couple_no_children'
         WHEN own > 0 AND step = 0 THEN 'couple_bio_children_only'
         WHEN step > 0 THEN 'couple_blended_family'
         WHEN other > 0 THEN 'couple_with_other_adults' ELSE 'couple_with_children' END AS pattern
  FROM c JOIN h USING (SERIALNO, state_code, year)
),
g AS (SELECT state_code, year, pattern, sum(WGTP) AS weighted_count, avg(adults) AS avg_adults, avg(children) AS avg_children FROM u GROUP BY ALL)
SELECT state_code, pattern,
  round_even(CAST(weighted_count AS DOUBLE) / nullif(CAST(sum(weighted_count) OVER (PARTITION BY state_code, year) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage,
  CAST(weighted_count AS BIGINT) AS weighted_count, CAST(avg_adults AS DOUBLE) AS avg_adults,
  CAST(avg_children AS DOUBLE) AS avg_children, year
FROM g
