-- The kinds of business that could host an exhibition, each with its tier.
SELECT 'tier_1_high_fit' AS fit_category, unnest(['cafe', 'gallery', 'books', 'florist', 'garden']) AS subcategory
UNION ALL SELECT 'tier_2_strong_potential', unnest(['bakery', 'bar', 'hotel', 'gift', 'community_centre'])
UNION ALL SELECT 'tier_3_worth_exploring', unnest(['library', 'museum', 'coworking', 'artwork'])
