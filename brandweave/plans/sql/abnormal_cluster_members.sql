-- The names of the implausibly large match clusters.
WITH stored AS (
    SELECT DISTINCT cluster_id, crawled_name FROM brand_master
    WHERE source = 'BC' AND cluster_id > 0 AND crawled_name IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM stored QUALIFY cluster_size > 30
