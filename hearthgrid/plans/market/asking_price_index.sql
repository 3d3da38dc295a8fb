-- uses: accepted_sales, accepted_rentals
WITH homes AS (
    SELECT 'sale' AS feed, mls_id::VARCHAR AS id, load_no, price, listing_type FROM accepted_sales
    UNION ALL SELECT 'rental', rental_id, load_no, price, listing_type FROM accepted_rentals
), loads AS (
    SELECT 'sale' AS feed, load_no, scrape_day FROM sale_loads
    UNION ALL SELECT 'rental', load_no, scrape_day FROM rental_loads
), ratios AS (
    SELECT later.feed, later.load_no, unnest(['all', 'listing_type']) AS level,
        unnest(['', coalesce(later.listing_type, 'unknown')]) AS code, later.price / earlier.price AS ratio
    FROM homes AS later LEFT JOIN homes AS earlier
      ON earlier.feed = later.feed AND earlier.id = later.id AND earlier.load_no = later.load_no - 1
     AND earlier.price > 0 AND later.price > 0
), series AS (SELECT feed, level, code FROM ratios UNION SELECT feed, 'all', '' FROM loads)
SELECT feed, scrape_day, level, code, count(ratio) AS pairs, geomean(ratio) AS price_ratio,
    100 * product(coalesce(geomean(ratio), 1)) OVER (PARTITION BY feed, level, code ORDER BY scrape_day) AS price_index
FROM series JOIN loads USING (feed) LEFT JOIN ratios USING (feed, load_no, level, code)
GROUP BY feed, scrape_day, level, code
