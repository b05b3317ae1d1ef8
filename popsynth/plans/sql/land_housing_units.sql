-- The landed housing table: valid rows, each distinct row once, values unchanged.
SELECT SERIALNO, state_code, year, WGTP, HHT, NOC, NP, TEN, HINCP, TAXAMT, MRGP, HHLDRAGEP,
  received_at
FROM h
