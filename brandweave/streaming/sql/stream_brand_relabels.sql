-- The products that were crawled with more than one brand.
SELECT
    substr(uuid, instr(uuid, '<>') + 2) AS sku_uuid,
    count(DISTINCT brand) AS brands,
    first(brand ORDER BY crawled_at, brand) AS first_brand,
    last(brand ORDER BY crawled_at, brand) AS current_brand,
    max(crawled_at) AS last_seen
FROM crawled_products WHERE brand IS NOT NULL AND crawled_at IS NOT NULL AND contains(uuid, '<>')
GROUP BY sku_uuid HAVING brands > 1
