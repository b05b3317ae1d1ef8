-- Each unit's income matched to its vintage's fitted property-tax brackets,
-- labels read as: <$nK below n*1000; $a-bK from a (literal) to below b*1000; $nK+ from n*1000.
pt AS (
  SELECT DISTINCT state_code, year,
    CASE WHEN HINCP > 0 AND HINCP <= 25000 THEN '<$25K' WHEN HINCP > 25000 AND HINCP <= 50000 THEN '$25-50K'
         WHEN HINCP > 50000 AND HINCP <= 75000 THEN '$50-75K' WHEN HINCP > 75000 AND HINCP <= 100000 THEN '$75-100K'
         WHEN HINCP > 100000 AND HINCP <= 150000 THEN '$100-150K' WHEN HINCP > 150000 AND HINCP <= 200000 THEN '$150-200K'
         WHEN HINCP > 200000 THEN '$200K+' END AS income_bracket
  FROM h WHERE TEN IN (1, 2) AND TAXAMT > 0
),
bounds(label, ord, lo, hi) AS (VALUES
  ('<$25K', 0, -1e12, 25000), ('$25-50K', 1, 25, 50000), ('$50-75K', 2, 50, 75000),
  ('$75-100K', 3, 75, 100000), ('$100-150K', 4, 100, 150000), ('$150-200K', 5, 150, 200000),
  ('$200K+', 6, 200000, 1e12)),
b AS (SELECT pt.state_code, pt.year, bounds.* FROM pt JOIN bounds ON pt.income_bracket = bounds.label),
x AS (
  SELECT h.SERIALNO, h.state_code, h.year, h.HINCP, b.label, b.ord,
         (h.HINCP >= b.lo AND h.HINCP < b.hi) AS holds
  FROM h LEFT JOIN b ON h.state_code = b.state_code AND h.year = b.year
  WHERE h.HINCP IS NOT NULL
)
SELECT SERIALNO, state_code, year, HINCP,
  coalesce(arg_min(label, ord) FILTER (WHERE holds), arg_max(label, ord)) AS income_bracket
FROM x GROUP BY SERIALNO, state_code, year, HINCP
