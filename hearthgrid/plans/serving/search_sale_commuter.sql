-- uses: enriched_sales
SELECT mls_id, row_number() OVER (ORDER BY recency DESC NULLS FIRST, mls_id) AS position, link, price,
    mls_insert_dt, price_change_dt, scrape_dt, flood_risk, downtown_walk_time, downtown_walk_transit_time,
    work_car_time, relative_a_car_time, highway_car_time, grocery_store_name, m_to_grocery, sq_feet_in,
    listing_description
FROM enriched_sales
WHERE loads_ago = 0 AND len(failed_tests) = 0
