-- uses: carried_first_seen
SELECT rental_id, price, listing_description, sq_feet_in, avdate, link, rented, smoking, lease_term,
    garage_size, bedrooms, den, bathrooms, cats, dogs, electricity, water, heat, internet, cable,
    util_check_listing, scrape_dt, first_seen_dt, longitude, latitude
FROM carried_first_seen
WHERE loads_ago = 0
