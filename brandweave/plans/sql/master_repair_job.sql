-- One row per name, without lone members, colliding ids or wrong codes.
WITH names AS (
    SELECT crawled_name, count(*) AS copies, min(cluster_id) AS only_id, min(source) AS only_source,
           first(standard_name ORDER BY updated_date DESC NULLS LAST, standard_name)
               FILTER (standard_name != '') AS standard_name
    FROM brand_master WHERE crawled_name IS NOT NULL GROUP BY crawled_name
), taken AS (
    SELECT crawled_name, source, cluster_id FROM brand_master
    WHERE crawled_name IS NOT NULL AND source IN ('BC', 'SC') AND cluster_id > 0
    QUALIFY row_number() OVER (PARTITION BY crawled_name ORDER BY source, updated_date DESC NULLS LAST, cluster_id) = 1
), remaining AS (
    SELECT * FROM taken QUALIFY count(*) OVER (PARTITION BY source, cluster_id) > 1
), colliding AS (
    SELECT crawled_name, (SELECT max(cluster_id) FROM brand_master) + dense_rank() OVER (ORDER BY cluster_id) AS new_id
    FROM remaining WHERE source = 'SC' AND cluster_id IN (SELECT cluster_id FROM remaining WHERE source = 'BC')
), placed AS (
    SELECT names.*, coalesce(new_id, cluster_id, -1) AS cluster_id, coalesce(source, 'UC') AS source
    FROM names LEFT JOIN remaining USING (crawled_name) LEFT JOIN colliding USING (crawled_name)
)
SELECT crawled_name, cluster_id, source, coalesce(standard_name, '') AS standard_name,
       copies > 1 OR only_id IS DISTINCT FROM cluster_id OR only_source IS DISTINCT FROM source AS repaired
FROM placed
