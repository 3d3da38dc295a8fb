-- Around each listing's point stand four probes, a hair's breadth away. `probes` has a bit for each that a
-- shape covers, by casting rays. The point is inside some shapes if between them they cover all four.
-- uses: sale_records, shape_edges
WITH probes AS (
    SELECT longitude, latitude, probe, longitude + dx AS x, latitude + dy AS y
    FROM (SELECT longitude, latitude FROM sale_records UNION SELECT longitude, latitude FROM rental_listings),
        (VALUES (1, 3e-11, 2e-11), (2, -2e-11, 3e-11), (4, -3e-11, -2e-11), (8, 2e-11, -3e-11)) AS t(probe, dx, dy)
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
), edges AS (
    SELECT *, unnest(generate_series(floor(y1 * 1000)::INT, floor(y2 * 1000)::INT)) AS belt FROM shape_edges
), in_rings AS (
    SELECT longitude, latitude, shape_no, part, ring_no, bit_xor(probe) AS probes
    FROM probes JOIN edges ON floor(y * 1000)::BIGINT = belt
    WHERE y1 <= y AND y < y2 AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL
)
SELECT longitude, latitude, shape_no,
    bit_or(if(ring_no = 1, probes, 0)) & ~bit_or(if(ring_no > 1, probes, 0)) AS probes
FROM in_rings
GROUP BY longitude, latitude, shape_no, part
