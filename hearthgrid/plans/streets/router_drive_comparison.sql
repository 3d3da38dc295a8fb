-- uses: nearest_road_nodes, drive_time_to_places, points_in_bands
WITH routed AS (
    SELECT longitude, latitude, place_name, min(cutoff_time) AS router_cutoff FROM points_in_bands
    WHERE commute_mode = 'CAR' AND cutoff_time BETWEEN 10 AND 60 AND cutoff_time % 5 = 0 GROUP BY ALL
), trips AS (
    SELECT feed, listing_id, place_name, node_id, metres / 50000 * 60 + minutes AS total, router_cutoff
    FROM current_listings CROSS JOIN places
    LEFT JOIN nearest_road_nodes USING (longitude, latitude)
    LEFT JOIN drive_time_to_places USING (place_name, node_id)
    LEFT JOIN routed USING (longitude, latitude, place_name)
    WHERE longitude IS NOT NULL AND abs(coordinate[2]) <= 180 AND abs(coordinate[1]) <= 90
)
SELECT feed, listing_id, place_name, node_id, if(total <= 60, total, NULL) AS minutes,
    if(total <= 60, greatest(10, ceil(total / 5) * 5), NULL)::INT AS street_cutoff, router_cutoff,
    CASE sign(coalesce(router_cutoff, 65) - coalesce(street_cutoff, 65))
        WHEN 0 THEN 'agree' WHEN -1 THEN 'router_faster' ELSE 'streets_faster' END AS verdict
FROM trips
