-- uses: enriched_sales
SELECT mls_id, row_number() OVER (ORDER BY recency DESC NULLS FIRST, mls_id) AS position, mls_number, link,
    price, mls_insert_dt, price_change_dt, scrape_dt, flood_risk, listing_description, downtown_walk_time,
    downtown_walk_transit_time, downtown_car_time, highway_car_time, relative_b_car_time, grocery_store_name,
    m_to_grocery
FROM enriched_sales
WHERE loads_ago = 0 AND price BETWEEN 900000 AND 1500000 AND bedrooms_above >= 3 AND bathrooms > 3
  AND parking_spaces >= 2 AND sq_feet_in >= 2000 AND flags && ['downtown_car_25', 'downtown_walk_30']
  AND NOT list_contains(flags, 'relative_b_car_10') AND coalesce(listing_type, 'House') = 'House'
