-- The brands that stores in scope sell but the dictionary lacks.
WITH crawls AS (
    SELECT if(instr(uuid, '<>') = 0, '', substr(uuid, instr(uuid, '<>') + 2)) AS sku_uuid, * FROM crawled_products
    WHERE uuid IS NOT NULL AND brand IS NOT NULL AND store_name IN (SELECT store FROM store_priorities)
),
dictionary AS (
    SELECT DISTINCT translate(crawled_name, '"''', '') AS name FROM crawled_brands WHERE crawled_name IS NOT NULL
)
SELECT
    translate(brand, '"''', '') AS brand,
    count(DISTINCT sku_uuid) AS products,
    count(DISTINCT store_name) AS stores,
    min(crawled_at) AS first_seen
FROM crawls WHERE translate(brand, '"''', '') NOT IN (FROM dictionary) GROUP BY 1
