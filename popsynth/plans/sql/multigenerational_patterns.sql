-- Mix of multigenerational household types with their mean size.
c AS (
  SELECT SERIALNO, state_code, year,
         bool_or(coalesce(RELSHIPP = 26, false)) AS has_parent,
         bool_or(coalesce(RELSHIPP = 27, false)) AS has_grandchild
  FROM p GROUP BY ALL
),
u AS (
  SELECT h.state_code, h.year, h.WGTP, h.NP,
    CASE WHEN has_parent AND has_grandchild THEN 'four_generations'
         WHEN has_grandchild THEN 'grandparent_with_grandchildren' ELSE 'adult_with_parent' END AS pattern
  FROM c JOIN h USING (SERIALNO, state_code, year) WHERE has_parent OR has_grandchild
),
g AS (SELECT state_code, year, pattern, sum(WGTP) AS weighted_count, avg(NP) AS avg_household_size FROM u GROUP BY ALL)
SELECT state_code, pattern,
  round_even(CAST(weighted_count AS DOUBLE) / nullif(CAST(sum(weighted_count) OVER (PARTITION BY state_code, year) AS DOUBLE), 0) * 100 * 100, 0) / 100 AS percentage,
  CAST(weighted_count AS BIGINT) AS weighted_count, CAST(avg_household_size AS DOUBLE) AS avg_household_size, year
FROM g
