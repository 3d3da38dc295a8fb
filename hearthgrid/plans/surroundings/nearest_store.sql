-- uses: current_listings, closest_stores
SELECT feed, listing_id, name AS grocery_store_name, metres AS m_to_grocery
FROM current_listings LEFT JOIN closest_stores USING (longitude, latitude)
