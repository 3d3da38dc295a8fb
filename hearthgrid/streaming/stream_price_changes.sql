-- uses: sale_records
WITH prices AS (SELECT id, scrape_day, min(price) AS price FROM sale_records WHERE price IS NOT NULL GROUP BY ALL)
SELECT today.id, today.scrape_day, earlier.scrape_day AS previous_day, earlier.price AS old_price,
    today.price AS new_price
FROM prices AS today ASOF JOIN prices AS earlier ON today.id = earlier.id AND today.scrape_day > earlier.scrape_day
WHERE today.price <> earlier.price
