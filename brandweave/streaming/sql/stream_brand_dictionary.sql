-- Each crawled brand's stores, and an example from its preferred store.
SELECT
    brand AS crawled_name,
    list(DISTINCT store_name ORDER BY store_name) AS store_list,
    first(product_url ORDER BY priority, product_url, image_url) AS product_url_1,
    first(image_url ORDER BY priority, product_url, image_url) AS image_url_1,
    max(crawled_at) AS last_seen
FROM crawled_products JOIN store_priorities ON store = store_name WHERE brand IS NOT NULL GROUP BY brand
