-- uses: rental_records
SELECT id, link, scrape_day, rental_id, available_dt AS avdate FROM rental_records
