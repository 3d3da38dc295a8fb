WITH pages AS (
    SELECT string_split(file_path, '/') AS parts, parts[2] AS feed, try_cast(parts[3] AS DATE) AS scrape_day,
        landed_at
    FROM feed_archives
    WHERE len(parts) = 4 AND regexp_full_match(parts[1], 'area_[0-9]+') AND parts[3] = scrape_day::VARCHAR
      AND (feed = 'sale' AND parts[4] GLOB 'sale_*_maxprice_*.zip'
           OR feed = 'rental' AND parts[4] GLOB 'rental_*_page_*.zip')
)
SELECT feed, scrape_day, count(*) AS files, count(DISTINCT parts[1]) AS areas,
    count(*) FILTER (landed_at::DATE > scrape_day) AS late_files, max(landed_at) AS last_landed_at,
    (scrape_day - lag(scrape_day) OVER (PARTITION BY feed ORDER BY scrape_day))::INT AS days_since_previous
FROM pages
GROUP BY feed, scrape_day
