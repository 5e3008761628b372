-- The master after the pending inserts and updates.
WITH usable AS (
    SELECT *, timezone('UTC', try_cast(updated_date AS TIMESTAMP)) AS changed_at FROM pending_changes
    WHERE cluster_id IS NOT NULL AND crawled_name IS NOT NULL
        AND regexp_full_match(updated_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
        AND try_cast(updated_date AS TIMESTAMP) >= '0001-01-01'
),
changes AS (
    SELECT
        cluster_id,
        translate(crawled_name, '"''', '') AS name,
        '' AS standard_name,
        coalesce(translate(source, '"''', ''), '') AS source,
        coalesce(translate(status, '"''', ''), '') AS status,
        changed_at,
        coalesce(translate(product_url_1, '"''', ''), '') AS product_url_1,
        coalesce(translate(image_url_1, '"''', ''), '') AS image_url,
        coalesce(translate(product_url_2, '"''', ''), '') AS product_url_2,
        query_type
    FROM usable QUALIFY row_number() OVER (PARTITION BY name, query_type ORDER BY change_no) = 1
),
grown AS (
    SELECT * FROM brand_master
    UNION ALL
    SELECT * EXCLUDE (query_type), NULL, NULL FROM changes ANTI JOIN brand_master ON crawled_name = name
    WHERE query_type = 'I'
),
updates AS (
    SELECT * EXCLUDE (query_type) FROM changes WHERE query_type = 'U'
)
SELECT * FROM grown ANTI JOIN updates ON crawled_name = name
UNION ALL
SELECT updates.*, '', '' FROM grown JOIN updates ON crawled_name = name
