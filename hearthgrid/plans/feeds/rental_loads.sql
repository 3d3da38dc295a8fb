-- The days on which the rental feed was crawled, numbered from the first and from the latest.
SELECT scrape_day, row_number() OVER (ORDER BY scrape_day) AS load_no,
    row_number() OVER (ORDER BY scrape_day DESC) - 1 AS loads_ago
FROM (SELECT DISTINCT scrape_day FROM rental_listings)
