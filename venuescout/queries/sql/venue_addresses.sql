-- For each venue footprint, the address that most of the records inside it give.
WITH ballots AS (
    SELECT DISTINCT objectid, source, source_id, street, zip
    FROM conform_businesses
    JOIN points_in_footprints USING (longitude, latitude)
    JOIN address_keys ON line = address_street AND code = address_zip
    WHERE source_id IS NOT NULL
), winners AS (
    SELECT objectid, street, zip, count(*) AS votes
    FROM ballots
    GROUP BY objectid, street, zip
    QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY count(*) DESC, street, zip) = 1
), turnout AS (
    SELECT objectid, count(DISTINCT (source, source_id)) AS records, count(DISTINCT (street, zip)) AS addresses
    FROM ballots
    GROUP BY objectid
)
SELECT objectid, bin, street, zip,
    coalesce(votes, 0) AS n_votes, coalesce(records, 0) AS n_records, coalesce(addresses, 0) AS n_addresses
FROM derived_buildings LEFT JOIN winners USING (objectid) LEFT JOIN turnout USING (objectid)
