-- Every georeference that is a well-formed point. EMPTY has a null geometry.
WITH decoded AS (
    SELECT DISTINCT georeference AS text, list_transform(
        regexp_extract_all(georeference, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), lambda n: TRY_CAST(n AS DOUBLE)
    ) AS xy
    FROM raw_food_stores
)
SELECT text, {'x': xy[1], 'y': xy[2]} AS geometry
FROM decoded
WHERE isfinite(xy[1]) AND isfinite(xy[2]) AND regexp_full_match(
    regexp_replace(upper(text), '[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?', 'n', 'g'), '\s*POINT\s*\(\s*n\s+n\s*\)\s*'
)
UNION ALL
SELECT text, NULL FROM decoded WHERE regexp_full_match(upper(text), '\s*POINT\s+EMPTY\s*')
