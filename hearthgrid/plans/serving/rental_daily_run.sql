-- uses: report_rows
SELECT report, rental_id, position, link, price, first_seen_dt, scrape_dt, flood_risk, grocery_store_name,
    m_to_grocery
FROM report_rows
WHERE search_name = 'rental'
