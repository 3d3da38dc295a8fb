-- uses: accepted_sales
SELECT * EXCLUDE (scrape_day, load_no, loads_ago) FROM accepted_sales WHERE loads_ago = 0
