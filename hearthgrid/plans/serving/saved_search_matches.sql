-- uses: nearest_store, listing_flood_risk, points_in_bands
WITH reach AS (
    SELECT longitude, latitude, list({place_name: place_name, commute_mode: commute_mode,
                                      cutoff_time: cutoff_time}) AS bands
    FROM points_in_bands GROUP BY ALL
)
SELECT search_id, listing_id, requestor, price,
    coalesce(recency = max(recency) OVER (PARTITION BY search_id), false) AS is_new
FROM current_listings
JOIN nearest_store USING (feed, listing_id)
JOIN listing_flood_risk USING (feed, listing_id)
LEFT JOIN reach USING (longitude, latitude)
JOIN saved_searches USING (feed)
WHERE (price_min IS NULL OR price >= price_min) AND (price_max IS NULL OR price <= price_max)
  AND (min_bedrooms IS NULL OR bedrooms >= min_bedrooms)
  AND (min_bathrooms IS NULL OR bathrooms >= min_bathrooms)
  AND (max_m_to_grocery IS NULL OR m_to_grocery <= max_m_to_grocery)
  AND (avoid_flood IS NOT TRUE OR flood_risk = 'Outside flood map')
  AND (coalesce(len(commutes), 0) = 0 OR list_count(commutes) = len(commutes) AND bands @> commutes)
