-- uses: commute_bands
SELECT feed, place_name, commute_mode, band, count(*) AS listings, median(price) AS median_price,
    median(price / sq_feet_in) FILTER (price > 0 AND sq_feet_in > 0) AS median_price_per_sq_foot
FROM commute_bands JOIN current_listings USING (feed, listing_id)
GROUP BY ALL
