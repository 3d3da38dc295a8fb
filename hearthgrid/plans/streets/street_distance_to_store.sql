-- uses: road_segments, store_points
WITH RECURSIVE paths AS (FROM road_segments WHERE highway <> 'motorway'),
nodes AS (FROM map_nodes WHERE node_id IN (SELECT one FROM paths)),
last_legs AS (
    SELECT node_id, 2 * 6371008.7714 * asin(least(1, sqrt(sin(radians(lat - store_lat) / 2) ** 2
        + cos(radians(store_lat)) * cos(radians(lat)) * sin(radians(lon - store_lon) / 2) ** 2))) AS leg
    FROM store_points, nodes
    QUALIFY row_number() OVER (PARTITION BY store_lon, store_lat ORDER BY leg, node_id) = 1
), walks(node_id, walk_m) USING KEY (node_id) AS (
    SELECT node_id, min(leg) FROM last_legs GROUP BY node_id
    UNION ALL
    SELECT other, min(changed.walk_m + metres)
    FROM walks AS changed JOIN paths ON one = changed.node_id
    LEFT JOIN recurring.walks AS known ON known.node_id = other
    WHERE changed.walk_m + metres < coalesce(known.walk_m, 'inf'::DOUBLE)
    GROUP BY other
)
SELECT node_id, walk_m FROM nodes LEFT JOIN walks USING (node_id)
