-- The names in the staged matches, with their dictionary links.
WITH dictionary AS (
    SELECT
        translate(crawled_name, '"''', '') AS name, product_url_1, image_url_1, product_url_2,
        count(*) OVER (PARTITION BY name) AS row_count
    FROM crawled_brands WHERE crawled_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY product_url_1, image_url_1, product_url_2) = 1
),
named AS (
    SELECT translate(brand_a, '"''', '') AS src, translate(brand_b, '"''', '') AS dst FROM staged_matches
    WHERE brand_a IS NOT NULL AND brand_b IS NOT NULL
)
SELECT src AS crawled_name, name IS NOT NULL AS in_dictionary, product_url_1, image_url_1, product_url_2
FROM (SELECT src FROM named UNION SELECT dst FROM named) LEFT JOIN dictionary ON name = src
