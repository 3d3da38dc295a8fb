-- The snapshot columns of each wanted, readable rental record, copies included.
-- uses: rental_records
SELECT rental_id, userid AS user_id, type AS listing_type, location AS neighbourhood, rent AS price,
    title AS listing_description, sq_feet AS raw_sq_feet, sq_feet_in, available_dt AS avdate,
    'https://rental.example' || link AS link, rented IS DISTINCT FROM 'Not-Rented' AS rented, smoking,
    lease_term, garage_size, bedroom_count AS bedrooms, has_den AS den, bath_count AS baths, cats, dogs,
    included[1] AS electricity, included[2] AS water, included[3] AS heat, included[4] AS internet,
    included[5] AS cable, included[6] AS util_check_listing, longitude, latitude,
    scrape_day::TIMESTAMP AS scrape_dt, landed_at
FROM rental_records
WHERE outcome = 'clean'
