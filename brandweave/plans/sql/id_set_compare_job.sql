-- Each changed set, its union with the old sets that it touches, and its unknown members.
WITH parsed AS (
    SELECT id, vintage, list_sort(list_distinct([
        trim(piece, ' ')::BIGINT FOR piece IN string_split(brand_id_set, ',')
        IF regexp_full_match(piece, ' *[0-9]{1,18} *')
    ])) AS members
    FROM brand_id_sets WHERE len(members) > 0
),
changed AS (
    SELECT members FROM parsed WHERE vintage = 'new' EXCEPT SELECT members FROM parsed WHERE vintage = 'old'
),
stored AS (
    SELECT unnest(members) AS member, members AS old_members FROM parsed WHERE vintage = 'old'
),
touched AS (
    SELECT
        members,
        flatten(list(coalesce(old_members, []))) AS nearby,
        list(member) FILTER (old_members IS NULL) AS unknown
    FROM (SELECT members, unnest(members) AS member FROM changed) LEFT JOIN stored USING (member) GROUP BY members
)
SELECT
    coalesce(array_to_string(list_sort(members::VARCHAR[]), ','), '') AS new_set,
    if(len(nearby) > 0, 'updated', 'new') AS kind,
    coalesce(array_to_string(list_sort(list_distinct(members || nearby)::VARCHAR[]), ','), '') AS merged_set,
    coalesce(array_to_string(list_sort(unknown::VARCHAR[]), ','), '') AS new_members
FROM touched
