-- uses: sale_records
SELECT id, scrape_day, price_change_dt,
    CASE WHEN pricechangedateutc ILIKE '%PM' AND hour(price_change_dt) < 12
         THEN price_change_dt + INTERVAL 12 HOUR
         WHEN pricechangedateutc ILIKE '%AM' AND hour(price_change_dt) = 12
         THEN price_change_dt - INTERVAL 12 HOUR
         ELSE price_change_dt END AS price_change_marked_dt,
    mls_insert_dt, bad_times AS is_bad
FROM sale_records
