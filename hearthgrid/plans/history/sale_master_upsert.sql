-- uses: accepted_sales
SELECT mls_id, last(mls_number ORDER BY scrape_day) AS mls_number, min(scrape_day) AS first_day,
    max(scrape_day) AS last_day, count(*)::INT AS days_seen, first(price ORDER BY scrape_day) AS first_price,
    last(price ORDER BY scrape_day) AS last_price, min(price) AS lowest_price, min(loads_ago) = 0 AS is_active
FROM accepted_sales
GROUP BY mls_id
