-- Per vintage: units, persons, and the rows on either side that do not fit the other.
m AS (
  SELECT SERIALNO, state_code, year, count(*) AS members,
    count(*) FILTER (WHERE RELSHIPP IN (20, 37, 38)) AS heads,
    count(*) FILTER (WHERE RELSHIPP IN (22, 23, 24) AND AGEP < 18) AS children
  FROM p GROUP BY ALL
),
units AS (
  SELECT state_code, year, count(*) AS units,
    count(*) FILTER (WHERE NP IS DISTINCT FROM coalesce(members, 0)) AS size_mismatches,
    count(*) FILTER (WHERE members > 0 AND heads = 0) AS no_householder,
    count(*) FILTER (WHERE NOC IS NOT NULL AND NOC <> coalesce(children, 0)) AS child_mismatches
  FROM h LEFT JOIN m USING (SERIALNO, state_code, year) GROUP BY ALL
),
people AS (
  SELECT state_code, year, count(*) AS persons,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.SERIALNO = p.SERIALNO
      AND h.state_code = p.state_code AND h.year = p.year)) AS orphan_persons
  FROM p GROUP BY ALL
)
SELECT state_code, year, coalesce(units, 0) AS units, coalesce(persons, 0) AS persons,
  coalesce(orphan_persons, 0) AS orphan_persons, coalesce(size_mismatches, 0) AS size_mismatches,
  coalesce(no_householder, 0) AS no_householder, coalesce(child_mismatches, 0) AS child_mismatches
FROM units FULL JOIN people USING (state_code, year)
