-- The brands that each brand is directly matched with, in pages of twenty.
WITH placed AS (
    SELECT brand_a AS brand, brand_b AS neighbour, count(*) OVER (PARTITION BY brand_a) AS degree,
           (row_number() OVER (PARTITION BY brand_a ORDER BY brand_b) + 19) // 20 AS page
    FROM (SELECT brand_a, brand_b FROM staged_matches UNION SELECT brand_b, brand_a FROM staged_matches)
    WHERE brand_a IS NOT NULL AND brand_b IS NOT NULL
)
SELECT brand, page, list(neighbour ORDER BY neighbour) AS neighbours, degree FROM placed GROUP BY brand, page, degree
