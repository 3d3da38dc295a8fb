-- uses: checked_sales
SELECT mls_id, scrape_dt, price, reasons = '' AS is_accepted, reasons FROM checked_sales
