-- Each clustered name's own standard name, or the only one among the names that share a cluster with it.
WITH members AS (
    SELECT DISTINCT cluster_id, crawled_name FROM brand_master
    WHERE source = 'BC' AND cluster_id > 0 AND crawled_name IS NOT NULL
), decided AS (
    SELECT crawled_name, min(standard_name) AS own FROM brand_master WHERE standard_name != '' GROUP BY crawled_name
), around AS (
    SELECT me.crawled_name, count(DISTINCT own) AS standards, min(own) AS example
    FROM members me JOIN members other USING (cluster_id)
    LEFT JOIN decided ON decided.crawled_name = other.crawled_name GROUP BY me.crawled_name
)
SELECT crawled_name, coalesce(own, if(standards = 1, example, NULL)) AS standard_name,
       CASE WHEN own IS NOT NULL THEN 'reviewed' WHEN standards = 1 THEN 'inherited'
            WHEN standards = 0 THEN 'unreviewed' ELSE 'conflict' END AS origin, standards
FROM around LEFT JOIN decided USING (crawled_name)
