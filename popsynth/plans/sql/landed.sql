-- Landed inputs: valid rows (keys and weight present, weight in range, one of
-- the 50 states or DC), each distinct row once.
WITH valid_states(code) AS (VALUES ('AK'),('AL'),('AR'),('AZ'),('CA'),('CO'),('CT'),('DC'),('DE'),('FL'),('GA'),('HI'),('IA'),('ID'),('IL'),('IN'),('KS'),('KY'),('LA'),('MA'),('MD'),('ME'),('MI'),('MN'),('MO'),('MS'),('MT'),('NC'),('ND'),('NE'),('NH'),('NJ'),('NM'),('NV'),('NY'),('OH'),('OK'),('OR'),('PA'),('RI'),('SC'),('SD'),('TN'),('TX'),('UT'),('VA'),('VT'),('WA'),('WI'),('WV'),('WY')),
h AS (
  SELECT DISTINCT * FROM housing_units
  WHERE SERIALNO IS NOT NULL AND state_code IS NOT NULL AND year IS NOT NULL
    AND WGTP IS NOT NULL AND WGTP >= 0
    AND state_code IN (SELECT code FROM valid_states)
),
p AS (
  SELECT DISTINCT * FROM person_records
  WHERE SERIALNO IS NOT NULL AND SPORDER IS NOT NULL AND state_code IS NOT NULL
    AND year IS NOT NULL AND PWGTP IS NOT NULL AND PWGTP >= 1
    AND state_code IN (SELECT code FROM valid_states)
)
