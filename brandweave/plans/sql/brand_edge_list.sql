-- The brand edges in both directions, and whether the dictionary has both ends.
WITH dictionary AS (
    SELECT DISTINCT translate(crawled_name, '"''', '') AS name FROM crawled_brands WHERE crawled_name IS NOT NULL
),
named AS (
    SELECT translate(brand_a, '"''', '') AS src, translate(brand_b, '"''', '') AS dst FROM staged_matches
    WHERE brand_a IS NOT NULL AND brand_b IS NOT NULL
)
SELECT src, dst, src IN (FROM dictionary) AND dst IN (FROM dictionary) AS accepted
FROM (SELECT src, dst FROM named UNION SELECT dst, src FROM named)
