-- The distance from every listing point to every store.
-- uses: sale_records, store_points
SELECT *, 2 * 6371008.7714 * asin(least(1, sqrt(sin(radians(store_lat - latitude) / 2) ** 2
    + cos(radians(latitude)) * cos(radians(store_lat)) * sin(radians(store_lon - longitude) / 2) ** 2))) AS metres
FROM (SELECT longitude, latitude FROM sale_records UNION SELECT longitude, latitude FROM rental_listings),
    store_points
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
