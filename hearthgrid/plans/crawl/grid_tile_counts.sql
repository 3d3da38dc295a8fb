-- uses: sale_records
WITH lines AS (
    SELECT line::INT AS line,
        if(line = 19, 50.842526e0, 51.2125013e0 + line * ((50.842526e0 - 51.2125013e0) / 19)) AS parallel_at,
        if(line = 19, -114.3157587e0, -113.8600018e0 + line * ((113.8600018e0 - 114.3157587e0) / 19)) AS meridian
    FROM range(20) AS numbers(line)
), tiles AS (
    SELECT 19 * n.line + e.line AS tile_no, n.line AS tile_row, e.line AS tile_col,
        n.parallel_at AS north, s.parallel_at AS south, e.meridian AS east, w.meridian AS west
    FROM lines AS n, lines AS s, lines AS e, lines AS w
    WHERE s.line = n.line + 1 AND w.line = e.line + 1
)
SELECT tiles.*, count(DISTINCT id) AS listings
FROM tiles LEFT JOIN (SELECT DISTINCT id, longitude, latitude FROM sale_records)
  ON latitude <= north AND (latitude > south OR tile_row = 18 AND latitude = south)
 AND longitude <= east AND (longitude > west OR tile_col = 18 AND longitude = west)
GROUP BY ALL
