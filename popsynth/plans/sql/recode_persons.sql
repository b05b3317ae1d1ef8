-- Survey codes turned into the project's labels, one row per person.
SELECT SERIALNO, SPORDER, state_code, year,
  CASE WHEN ESR IN (1, 2) THEN 'employed' WHEN ESR = 3 THEN 'unemployed'
       WHEN ESR IN (4, 5) THEN 'armed_forces' WHEN ESR = 6 THEN 'not_in_labor_force' END AS employment_status,
  CASE SEX WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex,
  CASE WHEN SCHL IS NULL THEN NULL WHEN SCHL <= 15 THEN 'no_hs_diploma' WHEN SCHL <= 17 THEN 'hs_graduate'
       WHEN SCHL <= 19 THEN 'some_college' WHEN SCHL = 20 THEN 'associates'
       WHEN SCHL = 21 THEN 'bachelors' WHEN SCHL = 22 THEN 'masters'
       WHEN SCHL <= 24 THEN 'professional_doctorate' ELSE 'unknown' END AS education_level,
  substr(CAST(OCCP AS VARCHAR), 1, 2) AS soc_major
FROM p
