-- uses: sale_current_load
WITH homes AS (FROM sale_current_load WHERE longitude IS NOT NULL AND price >= 10000),
pairs AS (
    SELECT a.mls_id, b.mls_id AS comparable_id, b.price AS comparable_price,
        2 * 6371008.7714 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS distance_m
    FROM homes AS a JOIN homes AS b USING (listing_type, bedrooms)
    WHERE a.mls_id <> b.mls_id AND distance_m <= 2000
)
SELECT mls_id,
    row_number() OVER (PARTITION BY mls_id ORDER BY round(distance_m * 100), comparable_id)::INT AS position,
    comparable_id, comparable_price, distance_m
FROM pairs
QUALIFY position <= 5
