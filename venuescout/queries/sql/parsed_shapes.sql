-- Every WKT text that is a well-formed polygon or multipolygon. EMPTY has a null geometry.
WITH written AS (
    SELECT the_geom AS text FROM raw_footprints UNION SELECT the_geom FROM raw_landmarks
), tidied AS (
    SELECT text,
        trim(regexp_replace(regexp_replace(upper(text), '\s+', ' ', 'g'), ' ?([(),]) ?', '\1', 'g'), ' ') AS tidy
    FROM written
), reduced AS (
    SELECT text, tidy, regexp_replace(regexp_replace(regexp_replace(
        tidy, '[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?', 'n', 'g'), '\(n n(,n n)*\)', 'r', 'g'), '\(r(,r)*\)', 'p', 'g'
    ) AS skeleton
    FROM tidied
), decoded AS (
    SELECT text, list_transform(string_split(trim(regexp_replace(tidy, '^[A-Z]+', ''), '()'), ')),(('),
        lambda p: list_transform(string_split(p, '),('), lambda r: list_transform(string_split(r, ','), lambda v: {
            'x': TRY_CAST(split_part(v, ' ', 1) AS DOUBLE), 'y': TRY_CAST(split_part(v, ' ', 2) AS DOUBLE)
        }))) AS geometry
    FROM reduced
    WHERE regexp_full_match(skeleton, 'POLYGONp|MULTIPOLYGON\(p(,p)*\)')
)
SELECT text, geometry
FROM decoded
WHERE list_bool_and([len(r) >= 4 AND r[1] = r[-1] FOR r IN flatten(geometry)])
    AND list_bool_and([coalesce(isfinite(v.x) AND isfinite(v.y), false) FOR v IN flatten(flatten(geometry))])
UNION ALL
SELECT text, NULL FROM tidied WHERE tidy IN ('POLYGON EMPTY', 'MULTIPOLYGON EMPTY')
