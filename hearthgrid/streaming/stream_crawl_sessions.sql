WITH arrivals AS (
    SELECT 'sale' AS feed, area_id, scrape_day, landed_at FROM sale_listings
    UNION ALL SELECT 'rental', area_id, scrape_day, landed_at FROM rental_listings
), starts AS (
    SELECT feed, area_id, landed_at, landed_at AS first_landed_at FROM arrivals
    QUALIFY coalesce(landed_at > lag(landed_at) OVER (PARTITION BY feed, area_id ORDER BY landed_at)
                                 + INTERVAL 10 MINUTE, true)
)
SELECT feed, area_id, first_landed_at, max(landed_at) AS last_landed_at, count(*) AS records,
    count(*) FILTER (landed_at::DATE > scrape_day) AS late_records, min(scrape_day) AS oldest_day
FROM arrivals ASOF JOIN starts USING (feed, area_id, landed_at)
GROUP BY ALL
