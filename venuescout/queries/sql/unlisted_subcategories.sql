-- The kinds of business inside the boundary that the tiers leave out, and the near misses among them.
WITH dropped AS (
    SELECT source, subcategory, count(*) AS n_businesses, (SELECT list(subcategory) FROM fit_tiers) AS listed
    FROM businesses_in_boundary ANTI JOIN fit_tiers USING (subcategory)
    GROUP BY source, subcategory
)
SELECT source, subcategory, n_businesses, list_filter(
    [lower(trim(piece, ' ')) FOR piece IN string_split(subcategory, ';')], lambda piece: list_contains(listed, piece)
)[1] AS near_miss
FROM dropped
