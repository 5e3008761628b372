-- The brands with at least 0.2 percent of all mentions.
WITH mentioned AS (
    SELECT unnest([brand_a, brand_b]) AS brand FROM staged_matches
)
SELECT brand, count(*) AS mentions FROM mentioned WHERE brand IS NOT NULL
GROUP BY brand HAVING 500 * count(*) >= (SELECT count(brand) FROM mentioned)
