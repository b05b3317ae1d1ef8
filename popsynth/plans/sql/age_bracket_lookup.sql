-- Each person's employment-table age bracket; ages no label holds take 65+.
SELECT SERIALNO, SPORDER, state_code, year, AGEP AS age,
  CASE WHEN AGEP BETWEEN 18 AND 24 THEN '18-24' WHEN AGEP BETWEEN 25 AND 34 THEN '25-34'
       WHEN AGEP BETWEEN 35 AND 44 THEN '35-44' WHEN AGEP BETWEEN 45 AND 54 THEN '45-54'
       WHEN AGEP BETWEEN 55 AND 64 THEN '55-64' ELSE '65+' END AS age_bracket
FROM p WHERE AGEP IS NOT NULL
