WITH located AS (
    SELECT *, lag(lon) OVER way AS last_lon, lag(lat) OVER way AS last_lat, lead(lon) OVER way AS next_lon
    FROM map_way_nodes JOIN map_ways USING (way_id)
    LEFT JOIN (FROM map_nodes WHERE abs(lon) <= 180 AND abs(lat) <= 90) USING (node_id)
    WHERE highway IS NOT NULL WINDOW way AS (PARTITION BY way_id ORDER BY seq)
), in_stretches AS (
    SELECT *, last_lon IS NULL OR next_lon IS NULL OR count(*) OVER (PARTITION BY node_id) > 1 AS is_junction
    FROM located WHERE lon IS NOT NULL AND coalesce(last_lon, next_lon) IS NOT NULL
), segments AS (
    SELECT *, max(if(is_junction, [seq, node_id], NULL)) OVER (
            PARTITION BY way_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opening,
        2 * 6371008.7714 * asin(least(1, sqrt(sin(radians(lat - last_lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(last_lat)) * sin(radians(lon - last_lon) / 2) ** 2))) AS metres,
        if(regexp_full_match(maxspeed, ' *[+]?[0-9]{1,9} *'), nullif(trim(maxspeed)::INT, 0), NULL) AS posted,
        if(highway IN ('footway', 'cycleway'), NULL, metres / 1000 / coalesce(posted, 50) * 60) AS minutes
    FROM in_stretches QUALIFY last_lon IS NOT NULL
)
SELECT way_id, opening[1]::INT AS from_seq, max(seq) AS to_seq, opening[2] AS from_node,
    arg_max(node_id, seq) AS to_node, count(*) AS segments, sum(metres) AS length_m,
    sum(if(oneway = '-1', NULL, minutes)) AS forward_minutes,
    sum(if(oneway = 'yes', NULL, minutes)) AS backward_minutes, bool_and(highway <> 'motorway') AS is_walkable
FROM segments GROUP BY way_id, opening
