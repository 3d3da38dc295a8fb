-- uses: clean_sales
SELECT DISTINCT * EXCLUDE (landed_at) FROM clean_sales
