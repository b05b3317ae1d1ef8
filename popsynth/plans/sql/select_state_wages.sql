-- Wage rows of the 50 states and DC, tagged with the state code.
state_names(state_code, AREA_TITLE) AS (VALUES ('AK','Alaska'),('AL','Alabama'),('AR','Arkansas'),('AZ','Arizona'),('CA','California'),('CO','Colorado'),('CT','Connecticut'),('DC','District of Columbia'),('DE','Delaware'),('FL','Florida'),('GA','Georgia'),('HI','Hawaii'),('IA','Iowa'),('ID','Idaho'),('IL','Illinois'),('IN','Indiana'),('KS','Kansas'),('KY','Kentucky'),('LA','Louisiana'),('MA','Massachusetts'),('MD','Maryland'),('ME','Maine'),('MI','Michigan'),('MN','Minnesota'),('MO','Missouri'),('MS','Mississippi'),('MT','Montana'),('NC','North Carolina'),('ND','North Dakota'),('NE','Nebraska'),('NH','New Hampshire'),('NJ','New Jersey'),('NM','New Mexico'),('NV','Nevada'),('NY','New York'),('OH','Ohio'),('OK','Oklahoma'),('OR','Oregon'),('PA','Pennsylvania'),('RI','Rhode Island'),('SC','South Carolina'),('SD','South Dakota'),('TN','Tennessee'),('TX','Texas'),('UT','Utah'),('VA','Virginia'),('VT','Vermont'),('WA','Washington'),('WI','Wisconsin'),('WV','West Virginia'),('WY','Wyoming'))
SELECT s.state_code, w.AREA_TITLE, w.OCC_CODE, w.OCC_TITLE, w.O_GROUP, CASE WHEN regexp_full_match(TOT_EMP, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TOT_EMP AS DOUBLE) END AS TOT_EMP, CASE WHEN regexp_full_match(A_MEDIAN, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A_MEDIAN AS DOUBLE) END AS A_MEDIAN, CASE WHEN regexp_full_match(A_PCT10, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A_PCT10 AS DOUBLE) END AS A_PCT10, CASE WHEN regexp_full_match(A_PCT25, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A_PCT25 AS DOUBLE) END AS A_PCT25, CASE WHEN regexp_full_match(A_PCT75, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A_PCT75 AS DOUBLE) END AS A_PCT75, CASE WHEN regexp_full_match(A_PCT90, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A_PCT90 AS DOUBLE) END AS A_PCT90, w.year
FROM wage_sheet w JOIN state_names s ON w.AREA_TITLE = s.AREA_TITLE
