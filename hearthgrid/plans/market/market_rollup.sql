-- uses: accepted_sales
WITH coded AS (
    SELECT *, translate(postal_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS postal,
        unnest(['postal_code', 'district', 'all']) AS level, unnest([postal, postal[:3], '']) AS code
    FROM accepted_sales
)
SELECT scrape_day, level, code, count(*) AS listings, median(price) AS median_price,
    sum(price) FILTER (price > 0 AND sq_feet_in > 0)
        / sum(sq_feet_in) FILTER (price > 0 AND sq_feet_in > 0) AS price_per_sq_foot
FROM coded
WHERE code IS NOT NULL
GROUP BY ALL
