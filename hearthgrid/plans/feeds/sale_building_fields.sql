-- uses: sale_records
SELECT id, scrape_day, bedrooms_above, bedrooms_below, bedrooms, sq_feet_in, stories, bad_building AS is_bad
FROM sale_records
