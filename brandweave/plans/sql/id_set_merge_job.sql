-- The stored sets after merging the new ones into them.
WITH RECURSIVE parsed AS (
    SELECT id, vintage, list_sort(list_distinct([
        trim(piece, ' ')::BIGINT FOR piece IN string_split(brand_id_set, ',')
        IF regexp_full_match(piece, ' *[0-9]{1,18} *')
    ])) AS members
    FROM brand_id_sets WHERE len(members) > 0
),
stored AS (
    SELECT id AS set_id, unnest(members) AS brand_id FROM parsed WHERE vintage = 'old' AND id IS NOT NULL
),
numbered AS (
    SELECT row_number() OVER (ORDER BY members) + (SELECT coalesce(max(set_id), 0) FROM stored) AS set_id, members
    FROM (SELECT DISTINCT members FROM parsed WHERE vintage = 'new')
),
found AS (
    SELECT set_id, unnest(members) AS brand_id FROM numbered
),
id_links AS (
    SELECT s.set_id AS src, f.set_id AS dst FROM stored s JOIN found f USING (brand_id)
),
id_arcs AS (
    SELECT src, dst FROM id_links UNION SELECT dst, src FROM id_links
),
id_reach(vertex, origin) AS (
    SELECT src, src FROM id_arcs
    UNION
    SELECT dst, origin FROM id_reach r JOIN id_arcs a ON src = vertex WHERE origin < dst
),
id_grouped AS (
    SELECT vertex, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS size
    FROM id_reach GROUP BY vertex
),
merged AS (
    SELECT DISTINCT coalesce(component, set_id) AS set_id, brand_id
    FROM (FROM stored UNION FROM found) LEFT JOIN id_grouped ON vertex = set_id
)
SELECT set_id, brand_id, CASE
    WHEN (set_id, brand_id) IN (SELECT set_id, brand_id FROM stored) THEN 'kept'
    WHEN set_id IN (SELECT set_id FROM found) THEN 'fresh'
    ELSE 'added' END AS change
FROM merged
