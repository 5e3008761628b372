-- The overlaps between changed sets and stored sets.
WITH parsed AS (
    SELECT id, vintage, list_sort(list_distinct([
        trim(piece, ' ')::BIGINT FOR piece IN string_split(brand_id_set, ',')
        IF regexp_full_match(piece, ' *[0-9]{1,18} *')
    ])) AS members
    FROM brand_id_sets WHERE len(members) > 0
),
stored AS (
    SELECT DISTINCT id AS old_id, unnest(members) AS member FROM parsed WHERE vintage = 'old' AND id IS NOT NULL
),
changed AS (
    SELECT members FROM parsed WHERE vintage = 'new'
    EXCEPT
    SELECT list(member ORDER BY member) FROM stored GROUP BY old_id
)
SELECT
    coalesce(array_to_string(list_sort(members::VARCHAR[]), ','), '') AS new_set,
    old_id,
    list(member ORDER BY member) AS shared,
    count(*) OVER (PARTITION BY members) AS old_sets,
    count(*) OVER (PARTITION BY old_id) AS new_sets
FROM (SELECT members, unnest(members) AS member FROM changed) JOIN stored USING (member)
GROUP BY members, old_id
