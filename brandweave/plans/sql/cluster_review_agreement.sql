-- Pairwise agreement of the clusters with the curators' standard names.
WITH curated AS (
    SELECT * FROM brand_master
    WHERE source IN ('BC', 'SC') AND cluster_id > 0 AND crawled_name IS NOT NULL AND standard_name <> ''
    QUALIFY row_number() OVER (PARTITION BY source, crawled_name ORDER BY cluster_id, standard_name) = 1
),
earlier_partners AS (
    SELECT
        source,
        row_number() OVER (PARTITION BY source, cluster_id) - 1 AS by_cluster,
        row_number() OVER (PARTITION BY source, standard_name) - 1 AS by_standard,
        row_number() OVER (PARTITION BY source, cluster_id, standard_name) - 1 AS by_both
    FROM curated
)
SELECT
    source,
    count(*) AS names,
    sum(by_cluster)::BIGINT AS cluster_pairs,
    sum(by_standard)::BIGINT AS standard_pairs,
    sum(by_both)::BIGINT AS agreeing_pairs,
    agreeing_pairs / nullif(cluster_pairs, 0) AS pair_precision,
    agreeing_pairs / nullif(standard_pairs, 0) AS pair_recall
FROM earlier_partners GROUP BY source
