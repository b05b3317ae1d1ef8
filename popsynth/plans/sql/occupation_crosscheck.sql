-- Workers and wages of the survey next to the wage sheet's major groups.
state_names(state_code, AREA_TITLE) AS (VALUES ('AK','Alaska'),('AL','Alabama'),('AR','Arkansas'),('AZ','Arizona'),('CA','California'),('CO','Colorado'),('CT','Connecticut'),('DC','District of Columbia'),('DE','Delaware'),('FL','Florida'),('GA','Georgia'),('HI','Hawaii'),('IA','Iowa'),('ID','Idaho'),('IL','Illinois'),('IN','Indiana'),('KS','Kansas'),('KY','Kentucky'),('LA','Louisiana'),('MA','Massachusetts'),('MD','Maryland'),('ME','Maine'),('MI','Michigan'),('MN','Minnesota'),('MO','Missouri'),('MS','Mississippi'),('MT','Montana'),('NC','North Carolina'),('ND','North Dakota'),('NE','Nebraska'),('NH','New Hampshire'),('NJ','New Jersey'),('NM','New Mexico'),('NV','Nevada'),('NY','New York'),('OH','Ohio'),('OK','Oklahoma'),('OR','Oregon'),('PA','Pennsylvania'),('RI','Rhode Island'),('SC','South Carolina'),('SD','South Dakota'),('TN','Tennessee'),('TX','Texas'),('UT','Utah'),('VA','Virginia'),('VT','Vermont'),('WA','Washington'),('WI','Wisconsin'),('WV','West Virginia'),('WY','Wyoming')),
w AS (SELECT * FROM (SELECT state_code, year, PWGTP, WAGP, CASE WHEN OCCP >= 10 AND OCCP < 500 THEN '11' WHEN OCCP >= 500 AND OCCP < 1000 THEN '13' WHEN OCCP >= 1000 AND OCCP < 1300 THEN '15' WHEN OCCP >= 1300 AND OCCP < 1600 THEN '17' WHEN OCCP >= 1600 AND OCCP < 2000 THEN '19' WHEN OCCP >= 2000 AND OCCP < 2100 THEN '21' WHEN OCCP >= 2100 AND OCCP < 2200 THEN '23' WHEN OCCP >= 2200 AND OCCP < 2600 THEN '25' WHEN OCCP >= 2600 AND OCCP < 3000 THEN '27' WHEN OCCP >= 3000 AND OCCP < 3600 THEN '29' WHEN OCCP >= 3600 AND OCCP < 3700 THEN '31' WHEN OCCP >= 3700 AND OCCP < 4000 THEN '33' WHEN OCCP >= 4000 AND OCCP < 4200 THEN '35' WHEN OCCP >= 4200 AND OCCP < 4300 THEN '37' WHEN OCCP >= 4300 AND OCCP < 4700 THEN '39' WHEN OCCP >= 4700 AND OCCP < 5000 THEN '41' WHEN OCCP >= 5000 AND OCCP < 6000 THEN '43' WHEN OCCP >= 6000 AND OCCP < 6200 THEN '45' WHEN OCCP >= 6200 AND OCCP < 7000 THEN '47' WHEN OCCP >= 7000 AND OCCP < 7700 THEN '49' WHEN OCCP >= 7700 AND OCCP < 9000 THEN '51' WHEN OCCP >= 9000 AND OCCP < 9800 THEN '53' WHEN OCCP >= 9800 AND OCCP < 9900 THEN '55' END AS g FROM p WHERE ESR IN (1, 2)) WHERE g IS NOT NULL),
s AS (SELECT state_code, year, g, sum(PWGTP) AS workers FROM w GROUP BY ALL),
c AS (SELECT state_code, year, g, WAGP, sum(PWGTP) OVER (PARTITION BY state_code, year, g ORDER BY WAGP) AS upto,
             sum(PWGTP) OVER (PARTITION BY state_code, year, g) AS whole FROM w WHERE WAGP > 0),
m AS (SELECT state_code, year, g, min(WAGP) AS median FROM c WHERE 2 * upto >= whole GROUP BY ALL),
e AS (SELECT n.state_code, x.year, left(OCC_CODE, 2) AS g, CASE WHEN regexp_full_match(TOT_EMP, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TOT_EMP AS DOUBLE) END AS employment, CASE WHEN regexp_full_match(A_MEDIAN, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A_MEDIAN AS DOUBLE) END AS median
      FROM wage_sheet x JOIN state_names n USING (AREA_TITLE) WHERE O_GROUP = 'major'),
a AS (SELECT s.*, 100.0 * workers / nullif(sum(workers) OVER (PARTITION BY state_code, year), 0) AS share FROM s),
b AS (SELECT e.*, 100.0 * employment / nullif(sum(employment) OVER (PARTITION BY state_code, year), 0) AS share FROM e)
SELECT coalesce(a.state_code, b.state_code) AS state_code, coalesce(a.year, b.year) AS year, coalesce(a.g, b.g) AS soc_major_group,
  CAST(a.workers AS BIGINT) AS workers, a.share AS worker_share, m.median AS survey_median_wage,
  b.employment, b.share AS employment_share, b.median AS sheet_median_wage
FROM a LEFT JOIN m USING (state_code, year, g)
FULL JOIN b ON a.state_code = b.state_code AND a.year = b.year AND a.g = b.g
