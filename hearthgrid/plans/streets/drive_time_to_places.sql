-- uses: road_segments
WITH RECURSIVE roads AS (
    SELECT *, if(regexp_full_match(maxspeed, ' *[+]?[0-9]{1,9} *'), nullif(trim(maxspeed)::INT, 0), NULL) AS posted
    FROM road_segments WHERE highway NOT IN ('footway', 'cycleway')
), drives AS (
    SELECT one, other, metres / 1000 / coalesce(posted, 50) * 60 AS takes
    FROM roads WHERE CASE oneway WHEN 'yes' THEN is_forward WHEN '-1' THEN NOT is_forward ELSE true END
), entrances AS (
    SELECT place_name, node_id
    FROM places, (FROM map_nodes WHERE node_id IN (SELECT one FROM roads))
    WHERE abs(coordinate[2]) <= 180 AND abs(coordinate[1]) <= 90
    QUALIFY row_number() OVER (PARTITION BY place_name ORDER BY sin(radians(lat - coordinate[1]) / 2) ** 2
        + cos(radians(coordinate[1])) * cos(radians(lat)) * sin(radians(lon - coordinate[2]) / 2) ** 2, node_id) <= 3
), times(place_name, node_id, minutes) USING KEY (place_name, node_id) AS (
    SELECT place_name, node_id, 0::DOUBLE FROM entrances
    UNION ALL
    SELECT changed.place_name, one, min(changed.minutes + takes)
    FROM times AS changed JOIN drives ON other = changed.node_id
    LEFT JOIN recurring.times AS known ON known.place_name = changed.place_name AND known.node_id = one
    WHERE changed.minutes + takes <= 60 AND changed.minutes + takes < coalesce(known.minutes, 'inf'::DOUBLE)
    GROUP BY 1, 2
)
SELECT *, greatest(10, ceil(minutes / 5) * 5)::INT AS cutoff_time FROM times
