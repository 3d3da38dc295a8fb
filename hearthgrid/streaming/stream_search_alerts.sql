-- uses: matching_rentals
SELECT rental_id, landed_at AS alerted_at, scrape_dt::DATE AS scrape_day, price, flood_risk, grocery_store_name,
    m_to_grocery
FROM matching_rentals
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY landed_at, scrape_dt, price, longitude, latitude) = 1
