-- The current sales and rentals side by side.
-- uses: sale_current_load, rental_current_load
SELECT 'sale' AS feed, mls_id::VARCHAR AS listing_id, longitude, latitude, price, sq_feet_in, bedrooms,
    bathrooms, greatest(mls_insert_dt, price_change_dt) AS recency
FROM sale_current_load
UNION ALL
SELECT 'rental', rental_id, longitude, latitude, price, sq_feet_in, bedrooms, bathrooms, first_seen_dt
FROM rental_current_load
