-- The certified small businesses of each building, as sorted lists.
WITH traits AS (
    SELECT DISTINCT bin, trait, value
    FROM loaded_certified UNPIVOT (value FOR trait IN (certification, vendor_formal_name, ethnicity, naics_sector))
    WHERE trim(value, ' ') <> ''
), lists AS (
    SELECT bin, map(list(trait), list(text)) AS listed
    FROM (SELECT bin, trait, string_agg(value, '; ' ORDER BY value) AS text FROM traits GROUP BY ALL)
    GROUP BY bin
), counts AS (
    SELECT bin, count(*) AS sbs_business_count FROM loaded_certified WHERE trim(bin, ' ') <> '' GROUP BY bin
)
SELECT bin, true AS has_sbs_business, sbs_business_count, listed['certification'] AS sbs_certification_types,
    listed['vendor_formal_name'] AS sbs_business_names, listed['ethnicity'] AS sbs_ethnicities,
    listed['naics_sector'] AS sbs_naics_sectors
FROM counts LEFT JOIN lists USING (bin)
