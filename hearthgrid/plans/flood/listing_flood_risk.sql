-- uses: current_listings, flooded_points
SELECT feed, listing_id, coalesce(risk, 'Outside flood map') AS flood_risk
FROM current_listings LEFT JOIN flooded_points USING (longitude, latitude)
