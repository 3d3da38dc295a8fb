-- Each store name on each point once.
-- uses: store_table_load
SELECT DISTINCT name, longitude AS store_lon, latitude AS store_lat FROM store_table_load WHERE has_point
