-- The businesses of each venue, once per entity, with the contact details that most of the entity's records hold.
WITH listed AS (
    SELECT footprint_bin AS bin, entity_id, min(fit_category) AS fit_category
    FROM housed_candidates JOIN resolve_business_entities ON record_id = source || ':' || source_id
    GROUP BY ALL
), cleaned AS (
    SELECT entity_id, record_id, nullif(nullif(regexp_replace(
        COLUMNS(['name', 'phone', 'website', 'address_street']),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ), ''), '0')
    FROM conform_businesses JOIN resolve_business_entities ON record_id = source || ':' || source_id
), held AS (
    SELECT * REPLACE (
        nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '^1?([0-9]{10})$', 1), '') AS phone
    )
    FROM cleaned
), winners AS (
    SELECT entity_id, detail, value
    FROM held UNPIVOT (value FOR detail IN (name, phone, website, address_street))
    GROUP BY entity_id, detail, value
    QUALIFY row_number() OVER (PARTITION BY entity_id, detail ORDER BY count(DISTINCT record_id) DESC, value) = 1
)
SELECT bin, entity_id, fit_category,
    min(value) FILTER (detail = 'name') AS name, min(value) FILTER (detail = 'phone') AS phone,
    min(value) FILTER (detail = 'website') AS website, min(value) FILTER (detail = 'address_street') AS address_street
FROM listed LEFT JOIN winners USING (entity_id)
GROUP BY ALL
