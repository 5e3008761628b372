-- Vertex ids for the master's names, and then for the new brands of the staged matches.
WITH mentions AS (
    SELECT crawled_name AS brand, false AS is_staged FROM brand_master
    UNION ALL
    SELECT unnest([brand_a, brand_b]), true FROM staged_matches
)
SELECT row_number() OVER (ORDER BY bool_and(is_staged), brand) - 1 AS id, brand, bool_and(is_staged) AS is_new
FROM mentions WHERE brand IS NOT NULL GROUP BY brand
