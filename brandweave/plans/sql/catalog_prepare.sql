-- One branded row per product of the stores in scope.
WITH crawls AS (
    SELECT if(instr(uuid, '<>') = 0, '', substr(uuid, instr(uuid, '<>') + 2)) AS sku_uuid, * FROM crawled_products
    WHERE uuid IS NOT NULL AND brand IS NOT NULL AND store_name IN (SELECT store FROM store_priorities)
)
SELECT sku_uuid, uuid, store_name, brand, sku, image_url, product_url FROM crawls
QUALIFY row_number() OVER (PARTITION BY sku_uuid ORDER BY brand, store_name, product_url, image_url, uuid, sku) = 1
