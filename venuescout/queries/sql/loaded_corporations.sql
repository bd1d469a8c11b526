-- All corporations, under their loaded column names.
SELECT * RENAME (current_entity_name AS entity_name, initial_dos_filing_date AS initial_filing_date)
FROM (SELECT nullif(COLUMNS(*), '') FROM raw_corporations)
