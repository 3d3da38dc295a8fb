-- uses: current_listings
SELECT floor(longitude * 16)::INT AS cell_x, floor(latitude * 16)::INT AS cell_y, bedrooms,
    count(*) FILTER (feed = 'sale') AS sale_count, count(*) FILTER (feed = 'rental') AS rental_count,
    median(price) FILTER (feed = 'sale') AS median_price, median(price) FILTER (feed = 'rental') AS median_rent,
    12 * median_rent / median_price AS gross_yield
FROM current_listings
WHERE longitude IS NOT NULL AND bedrooms IS NOT NULL AND price > 0
GROUP BY 1, 2, 3
HAVING count(DISTINCT feed) = 2
