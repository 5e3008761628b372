-- The curated master rows that the pending updates would overwrite.
WITH usable AS (
    SELECT *, timezone('UTC', try_cast(updated_date AS TIMESTAMP)) AS changed_at FROM pending_changes
    WHERE cluster_id IS NOT NULL AND crawled_name IS NOT NULL
        AND regexp_full_match(updated_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
        AND try_cast(updated_date AS TIMESTAMP) >= '0001-01-01'
),
updates AS (
    SELECT *, translate(crawled_name, '"''', '') AS name FROM usable WHERE query_type = 'U'
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY change_no) = 1
)
SELECT
    m.crawled_name, standard_name, user_id, m.cluster_id AS old_cluster_id, change_no, u.cluster_id AS new_cluster_id,
    coalesce(changed_at < m.updated_date, false) AS stale
FROM brand_master m JOIN updates u ON u.name = m.crawled_name WHERE standard_name <> ''
