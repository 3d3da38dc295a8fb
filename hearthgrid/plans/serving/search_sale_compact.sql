-- uses: enriched_sales
SELECT mls_id, row_number() OVER (ORDER BY recency DESC NULLS FIRST, mls_id) AS position, link, price,
    mls_insert_dt, price_change_dt, scrape_dt, flood_risk, relative_a_car_time, downtown_car_time,
    work_car_time, grocery_store_name, m_to_grocery, listing_description
FROM enriched_sales
WHERE loads_ago = 0 AND price BETWEEN 300000 AND 550000 AND sq_feet_in >= 1000 AND bathrooms >= 2
  AND bedrooms_above >= 2 AND bedrooms <= 3 AND has_covered_parking AND 'relative_a_car_20' IN flags
  AND CASE WHEN listing_type = 'Apartment' THEN true WHEN listing_type IS NOT NULL THEN stories < 3 END
