-- The match clusters that are small enough to read, one line each.
WITH stored AS (
    SELECT DISTINCT cluster_id, crawled_name FROM brand_master
    WHERE source = 'BC' AND cluster_id > 0 AND crawled_name IS NOT NULL
)
SELECT cluster_id, count(*) AS set_length, string_agg(crawled_name, ',' ORDER BY crawled_name) AS brand_list
FROM stored GROUP BY cluster_id HAVING count(*) < 20
