-- uses: sale_records
WITH RECURSIVE placed AS (
    SELECT DISTINCT id, longitude, latitude, -1 AS depth, 0::BIGINT AS tile_x, 0::BIGINT AS tile_y,
        50::BIGINT AS entries
    FROM sale_records
    WHERE id IS NOT NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90
    UNION ALL
    SELECT *, count(*) OVER (PARTITION BY x, y)
    FROM (SELECT id, longitude, latitude, depth + 1, floor(longitude * 2 ** (depth + 1))::BIGINT AS x,
              floor(latitude * 2 ** (depth + 1))::BIGINT AS y
          FROM placed WHERE entries >= 50 AND depth < 16)
)
SELECT DISTINCT depth, tile_x, tile_y, entries, entries >= 50 AS is_saturated
FROM placed
WHERE entries < 50 OR depth = 16
