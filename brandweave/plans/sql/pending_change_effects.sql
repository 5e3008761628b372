-- What applying each pending change would do.
WITH usable AS (
    SELECT *, timezone('UTC', try_cast(updated_date AS TIMESTAMP)) AS changed_at FROM pending_changes
    WHERE cluster_id IS NOT NULL AND crawled_name IS NOT NULL
        AND regexp_full_match(updated_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
        AND try_cast(updated_date AS TIMESTAMP) >= '0001-01-01'
),
effective AS (
    SELECT change_no, translate(crawled_name, '"''', '') AS name, query_type AS kind
    FROM usable WHERE query_type IN ('I', 'U')
    QUALIFY row_number() OVER (PARTITION BY name, query_type ORDER BY change_no) = 1
)
SELECT change_no, crawled_name, CASE
    WHEN cluster_id IS NULL THEN 'missing_cluster_id'
    WHEN crawled_name IS NULL THEN 'missing_name'
    WHEN change_no NOT IN (SELECT change_no FROM usable) THEN 'bad_date'
    WHEN (query_type IN ('I', 'U')) IS NOT true THEN 'bad_query_type'
    WHEN name IS NULL THEN 'superseded'
    WHEN name IN (SELECT crawled_name FROM brand_master) THEN if(kind = 'I', 'name_exists', 'updated')
    WHEN kind = 'I' THEN 'inserted'
    WHEN name IN (SELECT name FROM effective WHERE kind = 'I') THEN 'updated'
    ELSE 'name_unknown' END AS effect
FROM pending_changes LEFT JOIN effective USING (change_no)
