-- The candidates of each building in a repeatable order, with its best tier and leading name.
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY footprint_bin, subcategory) AS of_this_kind,
        regexp_replace(name, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS stripped,
        row_number() OVER (ORDER BY fit_category, subcategory, source_id NULLS FIRST, name NULLS FIRST,
            dba_name NULLS FIRST, website NULLS FIRST, phone NULLS FIRST, address_street NULLS FIRST,
            address_city NULLS FIRST) AS position
    FROM housed_candidates
)
SELECT footprint_bin AS bin, count(*) AS business_count, min(fit_category) AS best_fit_category,
    first(subcategory ORDER BY fit_category, of_this_kind DESC, position) AS primary_subcategory,
    first(stripped ORDER BY position) FILTER (stripped NOT IN ('', '0')) AS lead_name,
    list(struct_pack(
        name, dba_name, subcategory, fit_category, website, phone, address_street, address_city, source_id
    ) ORDER BY position) AS contained_businesses
FROM entries
GROUP BY footprint_bin
