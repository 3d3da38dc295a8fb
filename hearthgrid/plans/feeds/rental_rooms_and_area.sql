-- uses: rental_records
SELECT id, scrape_day, sq_feet_in, bedroom_count AS bedrooms, has_den AS den, bath_count AS baths,
    bad_rooms AS is_bad
FROM rental_records
