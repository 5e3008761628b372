-- Every product with the cluster and standard name of its brand.
WITH latest AS (
    SELECT * FROM brand_master
    WINDOW newest_first AS (PARTITION BY crawled_name ORDER BY updated_date DESC, cluster_id, source, standard_name)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT
    uuid_n, brand, cluster_id, latest.source AS cluster_source,
    coalesce(nullif(standard_name, ''), translate(brand, '"''', '')) AS resolved_brand
FROM product_dim LEFT JOIN latest ON crawled_name = translate(brand, '"''', '')
