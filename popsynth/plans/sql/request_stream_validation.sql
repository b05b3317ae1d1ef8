-- The validation stream ends with the same rows as validating the whole
-- request table at once: every distinct request, its first failing check.
SELECT request_id, reason IS NULL AS valid, reason,
  CASE WHEN reason IS NULL THEN upper(state) ELSE state END AS state,
  pums_year,
  CASE WHEN reason IS NULL THEN coalesce(bls_year, pums_year) ELSE bls_year END AS bls_year,
  CAST(CASE WHEN reason IS NULL THEN coalesce("count", 1) ELSE "count" END AS INTEGER) AS "count",
  complexity, pattern, seed
FROM (
  SELECT *,
    CASE WHEN state IS NULL OR length(state) <> 2 THEN 'bad_state'
         WHEN pums_year IS NULL OR pums_year NOT BETWEEN 2018 AND 2025 THEN 'bad_pums_year'
         WHEN coalesce("count", 1) NOT BETWEEN 1 AND 100 THEN 'bad_count'
         WHEN complexity IS NOT NULL AND complexity NOT IN ('simple', 'medium', 'complex')
           THEN 'bad_complexity' END AS reason
  FROM (SELECT DISTINCT * FROM gen_requests)
)
