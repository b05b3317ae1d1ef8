-- The landed person table: valid rows, each distinct row once, values unchanged.
SELECT SERIALNO, SPORDER, state_code, year, PWGTP, RELSHIPP, AGEP, SEX, ESR, SCHL, DIS, OCCP,
  WAGP, SEMP, SSP, SSIP, RETP, INTP, OIP, PAP, received_at
FROM p
