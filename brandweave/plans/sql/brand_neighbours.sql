-- The brands that each brand is directly matched with.
SELECT brand_a AS brand, list(brand_b ORDER BY brand_b) AS neighbours, count(*) AS degree
FROM (SELECT brand_a, brand_b FROM staged_matches UNION SELECT brand_b, brand_a FROM staged_matches)
WHERE brand_a IS NOT NULL AND brand_b IS NOT NULL GROUP BY brand_a
