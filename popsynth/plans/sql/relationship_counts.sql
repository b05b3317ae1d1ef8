-- Count of persons in each role per housing unit; null counts without persons.
c AS (
  SELECT SERIALNO, state_code, year,
    count(*) FILTER (WHERE RELSHIPP = 20) AS role_20, count(*) FILTER (WHERE RELSHIPP = 21) AS role_21,
    count(*) FILTER (WHERE RELSHIPP = 22) AS role_22, count(*) FILTER (WHERE RELSHIPP = 23) AS role_23,
    count(*) FILTER (WHERE RELSHIPP = 24) AS role_24, count(*) FILTER (WHERE RELSHIPP = 25) AS role_25,
    count(*) FILTER (WHERE RELSHIPP = 26) AS role_26, count(*) FILTER (WHERE RELSHIPP = 27) AS role_27,
    count(*) FILTER (WHERE RELSHIPP = 30) AS role_30, count(*) FILTER (WHERE RELSHIPP = 33) AS role_33,
    count(*) FILTER (WHERE RELSHIPP = 34) AS role_34, count(*) FILTER (WHERE RELSHIPP = 36) AS role_36
  FROM p GROUP BY ALL
)
SELECT h.SERIALNO, h.state_code, h.year,
  CAST(role_20 AS BIGINT) AS role_20, CAST(role_21 AS BIGINT) AS role_21, CAST(role_22 AS BIGINT) AS role_22,
  CAST(role_23 AS BIGINT) AS role_23, CAST(role_24 AS BIGINT) AS role_24, CAST(role_25 AS BIGINT) AS role_25,
  CAST(role_26 AS BIGINT) AS role_26, CAST(role_27 AS BIGINT) AS role_27, CAST(role_30 AS BIGINT) AS role_30,
  CAST(role_33 AS BIGINT) AS role_33, CAST(role_34 AS BIGINT) AS role_34, CAST(role_36 AS BIGINT) AS role_36
FROM h LEFT JOIN c USING (SERIALNO, state_code, year)
