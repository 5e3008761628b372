-- The faults of each name in the master.
WITH named AS (
    SELECT * FROM brand_master WHERE crawled_name IS NOT NULL
),
members AS (
    SELECT DISTINCT source, cluster_id, crawled_name FROM named WHERE source IN ('BC', 'SC') AND cluster_id > 0
)
SELECT crawled_name, 'repeated_name' AS problem FROM named GROUP BY crawled_name HAVING count(*) > 1
UNION
SELECT crawled_name, 'several_clusters' FROM members GROUP BY crawled_name HAVING count(*) > 1
UNION
SELECT crawled_name, 'lone_member' FROM members QUALIFY count(*) OVER (PARTITION BY source, cluster_id) = 1
UNION
SELECT crawled_name, 'shared_id' FROM members QUALIFY count(DISTINCT source) OVER (PARTITION BY cluster_id) = 2
UNION
SELECT crawled_name, 'bad_code' FROM named
WHERE (source IN ('BC', 'SC') AND cluster_id > 0 OR source = 'UC' AND cluster_id = -1) IS NOT true
