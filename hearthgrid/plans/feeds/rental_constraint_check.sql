-- uses: checked_rentals
SELECT rental_id, scrape_dt, price, reasons = '' AS is_accepted, reasons FROM checked_rentals
