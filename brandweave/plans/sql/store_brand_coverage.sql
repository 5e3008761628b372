-- Each store's products by what the master knows of their brand.
WITH products AS (
    SELECT source AS store, translate(min(brand), '"''', '') AS name FROM product_dim
    WHERE uuid_n IS NOT NULL AND source IS NOT NULL GROUP BY source, uuid_n
),
classified AS (
    SELECT store, CASE
        WHEN name IS NULL THEN 1
        WHEN name IN (SELECT crawled_name FROM brand_master WHERE source = 'BC') THEN 2
        WHEN name IN (SELECT crawled_name FROM brand_master WHERE source = 'SC') THEN 3
        WHEN name IN (SELECT crawled_name FROM brand_master) THEN 4
        ELSE 5 END AS standing
    FROM products
)
SELECT
    store,
    count(*) AS products,
    count(*) FILTER (standing = 1) AS no_brand,
    count(*) FILTER (standing = 2) AS match_clustered,
    count(*) FILTER (standing = 3) AS string_clustered,
    count(*) FILTER (standing = 4) AS unclustered,
    count(*) FILTER (standing = 5) AS not_in_master
FROM classified GROUP BY store
