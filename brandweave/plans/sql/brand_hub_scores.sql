-- How many of each brand's neighbours are linked with each other.
WITH links AS (
    SELECT brand_a AS src, brand_b AS dst FROM staged_matches WHERE brand_a <> brand_b
),
arcs AS (
    SELECT src, dst FROM links UNION SELECT dst, src FROM links
),
closed AS (
    SELECT a.src, count(*) AS triangles FROM arcs a
    JOIN arcs b ON b.src = a.src AND a.dst < b.dst JOIN arcs c ON c.src = a.dst AND c.dst = b.dst GROUP BY a.src
)
SELECT
    src AS brand, degree, coalesce(triangles, 0) AS triangles,
    coalesce(triangles, 0) / (degree * (degree - 1) / 2) AS cohesion
FROM (SELECT src, count(*) AS degree FROM arcs GROUP BY src) LEFT JOIN closed USING (src) WHERE degree > 1
