-- Distinct 2-digit state codes and state names of the census rows.
SELECT DISTINCT lpad(CAST(state AS VARCHAR), 2, '0') AS state_code, stname AS state_name
FROM census_counties
