-- uses: rental_current_load
SELECT rental_id, price, rented, scrape_dt, first_seen_dt FROM rental_current_load
