-- The one closest store to every listing point.
-- uses: store_distances
SELECT * FROM store_distances
QUALIFY row_number() OVER (
    PARTITION BY longitude, latitude ORDER BY metres, name NULLS LAST, store_lon, store_lat) = 1
