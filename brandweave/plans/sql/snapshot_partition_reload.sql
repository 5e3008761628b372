-- What each dated folder holds once the newest one of a segment has lost its repeated rows.
WITH counted AS (
    SELECT *, count(*) AS copies FROM match_snapshots GROUP BY ALL
),
folders AS (
    SELECT
        segment, year, month, day, sum(copies)::BIGINT AS all_rows, count(*) AS distinct_rows,
        row_number() OVER (PARTITION BY segment ORDER BY year DESC, month DESC, day DESC) AS recency
    FROM counted GROUP BY segment, year, month, day
)
SELECT
    segment AS domain, year, month, day,
    if(segment = 'pets' AND recency = 1, distinct_rows, all_rows) AS row_count,
    segment = 'pets' AND recency = 1 AS reloaded,
    recency
FROM folders
