-- Rental snapshot rows with the reasons for refusing them.
-- uses: rental_daily_snapshots
SELECT *, concat_ws(',',
    if(length(smoking) > 20 OR length(lease_term) > 50 OR length(garage_size) > 100 OR length(link) > 200
       OR length(listing_description) > 5000, 'too_long', NULL),
    if(count(*) OVER (PARTITION BY rental_id, scrape_dt) > 1, 'duplicate_id', NULL)) AS reasons
FROM rental_daily_snapshots
