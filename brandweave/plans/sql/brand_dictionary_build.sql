-- Each brand's stores, and example links from its two preferred stores.
WITH crawls AS (
    SELECT if(instr(uuid, '<>') = 0, '', substr(uuid, instr(uuid, '<>') + 2)) AS sku_uuid, * FROM crawled_products
    WHERE uuid IS NOT NULL AND brand IS NOT NULL AND store_name IN (SELECT store FROM store_priorities)
),
products AS (
    SELECT * FROM crawls
    QUALIFY row_number() OVER (PARTITION BY sku_uuid ORDER BY brand, store_name, product_url, image_url) = 1
),
examples AS (
    SELECT *, (SELECT min(priority) FROM store_priorities WHERE store = store_name) AS priority FROM products
    QUALIFY row_number() OVER (PARTITION BY brand, store_name ORDER BY product_url, image_url) = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY brand ORDER BY priority, product_url, image_url) AS place FROM examples
)
SELECT
    brand AS crawled_name,
    list(store_name ORDER BY store_name) AS store_list,
    max(product_url) FILTER (place = 1) AS product_url_1,
    max(image_url) FILTER (place = 1) AS image_url_1,
    max(product_url) FILTER (place = 2) AS product_url_2
FROM ranked GROUP BY brand
