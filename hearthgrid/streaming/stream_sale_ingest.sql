-- uses: accepted_sales
SELECT mls_id, scrape_day, price, bedrooms, sq_feet_in, mls_insert_dt, loads_ago = 0 AS is_current
FROM accepted_sales
