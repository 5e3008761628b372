-- One dictionary row per name without quotes.
WITH dictionary AS (
    SELECT
        translate(crawled_name, '"''', '') AS name, product_url_1, image_url_1, product_url_2,
        count(*) OVER (PARTITION BY name) AS row_count
    FROM crawled_brands WHERE crawled_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY product_url_1, image_url_1, product_url_2) = 1
)
SELECT name AS crawled_name, * EXCLUDE (name) FROM dictionary
