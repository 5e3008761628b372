-- The dictionary names that cleaning turns into a name outside the dictionary.
WITH dictionary AS (
    SELECT DISTINCT translate(crawled_name, '"''', '') AS name FROM crawled_brands WHERE crawled_name IS NOT NULL
),
products AS (
    SELECT
        uuid_n,
        brand,
        regexp_replace(
            regexp_replace(
                regexp_replace(
                    brand,
                    '[\x{4E00}-\x{9FA0}\x{30A1}-\x{30F4}\x{30FC}\x{3041}-\x{3094}\x{9A}-\x{BB}\x{BF}-\x{FF}'
                    || '\x{3A3}\x{2264}\x{2122},()?^]', '', 'g'),
                '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
            ' +', ' ', 'g') AS cleaned
    FROM product_dim WHERE uuid_n IS NOT NULL
)
SELECT
    translate(brand, '"''', '') AS crawled_name,
    translate(cleaned, '"''', '') AS staged_as,
    count(DISTINCT uuid_n) AS products
FROM products WHERE crawled_name IN (FROM dictionary) AND staged_as NOT IN (FROM dictionary) GROUP BY ALL
