-- Sale snapshot rows with the reasons for refusing them.
-- uses: sale_daily_snapshots
SELECT *, concat_ws(',',
    if(mls_id IS NULL, 'null_id', NULL),
    if(mls_number IS NULL, 'null_number', NULL),
    if(length(postal_code) > 6 OR length(mls_number) > 8 OR length(listing_description) > 5000
       OR greatest(length(listing_type), length(property_type), length(ownership_type)) > 50
       OR greatest(length(listing_address), length(link)) > 200
       OR greatest(length(amenities), length(parking), length(lot_size)) > 300, 'too_long', NULL),
    if(count(mls_id) OVER (PARTITION BY mls_id, scrape_dt) > 1, 'duplicate_id', NULL)) AS reasons
FROM sale_daily_snapshots
