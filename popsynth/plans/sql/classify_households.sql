-- Every housing unit with its weight and first-match household pattern.
roles AS (
  SELECT SERIALNO, state_code, year,
         count(*) FILTER (WHERE RELSHIPP = 24) AS r24, count(*) FILTER (WHERE RELSHIPP = 26) AS r26,
         count(*) FILTER (WHERE RELSHIPP = 27) AS r27, count(*) FILTER (WHERE RELSHIPP = 33) AS r33
  FROM p GROUP BY ALL
)
SELECT h.SERIALNO, h.state_code, h.year, h.WGTP,
  CASE
    WHEN coalesce(HHT = 1 AND NOC = 0, false) THEN 'married_couple_no_children'
    WHEN coalesce(HHT = 1 AND NOC > 0 AND r24 = 0, false) THEN 'married_couple_with_children'
    WHEN coalesce(HHT = 1 AND r24 > 0, false) THEN 'blended_family'
    WHEN coalesce(HHT IN (2, 3) AND NOC > 0, false) THEN 'single_parent'
    WHEN coalesce(r27 > 0, false) OR coalesce(r26 > 0, false) THEN 'multigenerational'
    WHEN coalesce(r33 > 0, false) THEN 'unmarried_partners'
    ELSE 'single_adult' END AS pattern
FROM h LEFT JOIN roles r USING (SERIALNO, state_code, year)
