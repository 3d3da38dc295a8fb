-- The nearest end of a drivable segment for every current listing's point and every store's.
-- uses: current_listings, store_points, road_segments
WITH points AS (
    SELECT longitude, latitude FROM current_listings WHERE longitude IS NOT NULL
    UNION SELECT store_lon, store_lat FROM store_points
), nodes AS (
    FROM map_nodes WHERE node_id IN (SELECT one FROM road_segments WHERE highway NOT IN ('footway', 'cycleway'))
)
SELECT longitude, latitude, node_id, 2 * 6371008.7714 * asin(least(1, sqrt(sin(radians(lat - latitude) / 2) ** 2
    + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ** 2))) AS metres
FROM points, nodes
QUALIFY row_number() OVER (PARTITION BY longitude, latitude ORDER BY metres, node_id) = 1
