-- Each raw brand with its cleaned form.
WITH cleaned AS (
    SELECT
        brand,
        regexp_replace(
            regexp_replace(
                regexp_replace(
                    brand,
                    '[\x{4E00}-\x{9FA0}\x{30A1}-\x{30F4}\x{30FC}\x{3041}-\x{3094}\x{9A}-\x{BB}\x{BF}-\x{FF}'
                    || '\x{3A3}\x{2264}\x{2122},()?^]', '', 'g'),
                '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
            ' +', ' ', 'g') AS clean_brand,
        count(*) AS row_count
    FROM crawled_products WHERE brand IS NOT NULL GROUP BY brand
)
SELECT *, count(*) OVER (PARTITION BY clean_brand) AS spellings FROM cleaned
