-- Detailed occupations per state and year with whole-number wages.
state_names(state_code, AREA_TITLE) AS (VALUES ('AK','Alaska'),('AL','Alabama'),('AR','Arkansas'),('AZ','Arizona'),('CA','California'),('CO','Colorado'),('CT','Connecticut'),('DC','District of Columbia'),('DE','Delaware'),('FL','Florida'),('GA','Georgia'),('HI','Hawaii'),('IA','Iowa'),('ID','Idaho'),('IL','Illinois'),('IN','Indiana'),('KS','Kansas'),('KY','Kentucky'),('LA','Louisiana'),('MA','Massachusetts'),('MD','Maryland'),('ME','Maine'),('MI','Michigan'),('MN','Minnesota'),('MO','Missouri'),('MS','Mississippi'),('MT','Montana'),('NC','North Carolina'),('ND','North Dakota'),('NE','Nebraska'),('NH','New Hampshire'),('NJ','New Jersey'),('NM','New Mexico'),('NV','Nevada'),('NY','New York'),('OH','Ohio'),('OK','Oklahoma'),('OR','Oregon'),('PA','Pennsylvania'),('RI','Rhode Island'),('SC','South Carolina'),('SD','South Dakota'),('TN','Tennessee'),('TX','Texas'),('UT','Utah'),('VA','Virginia'),('VT','Vermont'),('WA','Washington'),('WI','Wisconsin'),('WV','West Virginia'),('WY','Wyoming')),
w AS (
  SELECT s.state_code, w.OCC_CODE, w.OCC_TITLE, w.year,
    CASE WHEN regexp_full_match(w.TOT_EMP, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(w.TOT_EMP AS DOUBLE) END AS tot_emp, CASE WHEN regexp_full_match(w.A_MEDIAN, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(w.A_MEDIAN AS DOUBLE) END AS a_median,
    CASE WHEN regexp_full_match(w.A_PCT10, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(w.A_PCT10 AS DOUBLE) END AS a_pct10, CASE WHEN regexp_full_match(w.A_PCT25, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(w.A_PCT25 AS DOUBLE) END AS a_pct25,
    CASE WHEN regexp_full_match(w.A_PCT75, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(w.A_PCT75 AS DOUBLE) END AS a_pct75, CASE WHEN regexp_full_match(w.A_PCT90, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(w.A_PCT90 AS DOUBLE) END AS a_pct90
  FROM wage_sheet w JOIN state_names s ON w.AREA_TITLE = s.AREA_TITLE
)
SELECT OCC_CODE AS soc_code, OCC_TITLE AS occupation_title, state_code,
  CAST(trunc(tot_emp) AS BIGINT) AS employment_count, CAST(trunc(a_median) AS BIGINT) AS median_annual_wage,
  CAST(trunc(coalesce(a_pct10, 0)) AS BIGINT) AS p10_annual_wage, CAST(trunc(coalesce(a_pct25, 0)) AS BIGINT) AS p25_annual_wage,
  CAST(trunc(coalesce(a_pct75, 0)) AS BIGINT) AS p75_annual_wage, CAST(trunc(coalesce(a_pct90, 0)) AS BIGINT) AS p90_annual_wage,
  year
FROM w WHERE NOT OCC_CODE LIKE '%0000' AND tot_emp > 0 AND a_median IS NOT NULL
