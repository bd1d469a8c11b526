-- Each business or corporation name that has a key, with that key.
WITH written AS (
    SELECT unnest([name, dba_name]) AS text FROM conform_businesses UNION SELECT entity_name FROM loaded_corporations
)
SELECT text, array_to_string(if(words[-1] IN ('llc', 'inc', 'corp', 'ltd'), words[:-2], words), ' ') AS key
FROM (SELECT text, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM written)
WHERE key NOT IN ('', '0')
