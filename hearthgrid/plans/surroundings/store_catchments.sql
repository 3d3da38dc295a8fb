-- uses: current_listings, closest_stores
WITH assigned AS (FROM current_listings JOIN closest_stores USING (longitude, latitude))
SELECT store.name, store.store_lon AS longitude, store.store_lat AS latitude,
    count(*) FILTER (feed = 'sale') AS sale_count, count(*) FILTER (feed = 'rental') AS rental_count,
    avg(metres) AS mean_m, max(metres) AS max_m, median(price) FILTER (feed = 'sale') AS median_sale_price
FROM store_points AS store
LEFT JOIN assigned ON store.name IS NOT DISTINCT FROM assigned.name
    AND store.store_lon = assigned.store_lon AND store.store_lat = assigned.store_lat
GROUP BY 1, 2, 3
