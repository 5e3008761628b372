-- The latest assignment of every name, from the master or from a change.
WITH usable AS (
    SELECT *, timezone('UTC', try_cast(updated_date AS TIMESTAMP)) AS changed_at FROM pending_changes
    WHERE cluster_id IS NOT NULL AND crawled_name IS NOT NULL
        AND regexp_full_match(updated_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
        AND try_cast(updated_date AS TIMESTAMP) >= '0001-01-01'
),
assignments AS (
    SELECT crawled_name, cluster_id, source, updated_date, NULL::BIGINT AS change_no FROM brand_master
    UNION ALL
    SELECT translate(crawled_name, '"''', ''), cluster_id, source, changed_at, change_no FROM usable
)
SELECT * FROM assignments WHERE crawled_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crawled_name ORDER BY updated_date DESC, change_no DESC, cluster_id, source) = 1
