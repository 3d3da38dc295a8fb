-- uses: matching_rentals, rental_current_load
SELECT DISTINCT rental_id, dense_rank() OVER (ORDER BY first_seen_dt DESC, rental_id) AS position, link, price,
    first_seen_dt, scrape_dt, flood_risk, downtown_walk_time, downtown_walk_transit_time, work_car_time,
    relative_a_car_time, grocery_store_name, m_to_grocery, listing_description
FROM matching_rentals
JOIN (SELECT rental_id, scrape_dt, first_seen_dt FROM rental_current_load) USING (rental_id, scrape_dt)
