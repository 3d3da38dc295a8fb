-- Every segment of a road, once in each direction.
WITH nodes AS (FROM map_nodes WHERE abs(lon) <= 180 AND abs(lat) <= 90),
steps AS (SELECT *, lead(node_id) OVER (PARTITION BY way_id ORDER BY seq) AS next_id FROM map_way_nodes)
SELECT unnest([a.node_id, b.node_id]) AS one, unnest([b.node_id, a.node_id]) AS other,
    unnest([true, false]) AS is_forward, highway, oneway, maxspeed,
    2 * 6371008.7714 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS metres
FROM steps JOIN map_ways USING (way_id)
JOIN nodes AS a ON a.node_id = steps.node_id
JOIN nodes AS b ON b.node_id = next_id
WHERE highway IS NOT NULL
