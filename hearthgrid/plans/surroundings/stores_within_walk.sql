-- uses: sale_current_load, store_distances
SELECT mls_id,
    if(longitude IS NULL, NULL, count(*) FILTER (metres <= 500)) AS stores_500m,
    if(longitude IS NULL, NULL, count(*) FILTER (metres <= 1000)) AS stores_1000m,
    if(longitude IS NULL, NULL, count(DISTINCT name) FILTER (metres <= 1000)) AS names_1000m
FROM sale_current_load LEFT JOIN store_distances USING (longitude, latitude)
GROUP BY mls_id, longitude
