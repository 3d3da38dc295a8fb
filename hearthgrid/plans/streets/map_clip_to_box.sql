WITH nodes AS (
    SELECT *, lon BETWEEN -114.455184 AND -113.713607 AND lat BETWEEN 50.838713 AND 51.268603 AS in_box
    FROM map_nodes
), kept AS (
    FROM map_way_nodes WHERE way_id IN (SELECT way_id FROM map_way_nodes JOIN nodes USING (node_id) WHERE in_box)
)
SELECT node_id, lon, lat, in_box, count(DISTINCT way_id) AS kept_ways
FROM nodes LEFT JOIN kept USING (node_id)
GROUP BY ALL
HAVING in_box OR kept_ways > 0
