-- Each state with the ascending distinct years of its landed housing rows.
SELECT state_code, list_sort(list(DISTINCT year)) AS years FROM h GROUP BY state_code
