-- The number of clusters of each source and size.
WITH sizes AS (
    SELECT source, count(DISTINCT crawled_name) AS cluster_size FROM brand_master
    WHERE source IN ('BC', 'SC') AND cluster_id > 0 GROUP BY source, cluster_id
)
SELECT *, count(*) AS clusters FROM sizes WHERE cluster_size > 0 GROUP BY ALL
