-- The spelling of each match cluster that most products carry.
WITH stored AS (
    SELECT DISTINCT cluster_id, crawled_name FROM brand_master
    WHERE source = 'BC' AND cluster_id > 0 AND crawled_name IS NOT NULL
),
carried AS (
    SELECT stored.*, uuid_n FROM stored LEFT JOIN product_dim ON crawled_name = translate(brand, '"''', '')
),
best AS (
    SELECT cluster_id, crawled_name AS suggested_name, count(DISTINCT uuid_n) AS name_products
    FROM carried GROUP BY cluster_id, crawled_name
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY name_products DESC, crawled_name) = 1
)
SELECT best.*, count(DISTINCT uuid_n) AS cluster_products, count(DISTINCT crawled_name) AS names
FROM best JOIN carried USING (cluster_id) GROUP BY ALL
