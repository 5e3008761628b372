-- Directed match counts between numbered brands, and their mirrors.
WITH edges AS (
    SELECT brand_a, brand_b, count(*) AS match_count FROM staged_matches
    WHERE brand_a IS NOT NULL AND brand_b IS NOT NULL GROUP BY ALL
),
vertices AS (
    SELECT brand, row_number() OVER (ORDER BY brand) - 1 AS id
    FROM (SELECT brand_a AS brand FROM edges UNION SELECT brand_b FROM edges)
),
coded AS (
    SELECT a.id AS src, b.id AS dst, match_count
    FROM edges JOIN vertices a ON a.brand = brand_a JOIN vertices b ON b.brand = brand_b
)
SELECT src, dst, false AS mirrored, match_count FROM coded
UNION ALL
SELECT dst, src, true, match_count FROM coded
