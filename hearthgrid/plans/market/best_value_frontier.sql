-- uses: sale_current_load, points_in_bands
WITH homes AS (
    SELECT mls_id, listing_type, bedrooms, price, sq_feet_in, min(cutoff_time) AS work_minutes
    FROM sale_current_load JOIN points_in_bands USING (longitude, latitude)
    WHERE place_name = 'work' AND commute_mode = 'CAR' AND listing_type IS NOT NULL AND bedrooms IS NOT NULL
      AND price >= 10000 AND sq_feet_in > 0
    GROUP BY ALL
)
SELECT * FROM homes AS home
WHERE NOT EXISTS (
    FROM homes AS rival
    WHERE rival.listing_type = home.listing_type AND rival.bedrooms = home.bedrooms
      AND rival.price <= home.price AND rival.sq_feet_in >= home.sq_feet_in
      AND rival.work_minutes <= home.work_minutes
      AND (rival.price < home.price OR rival.sq_feet_in > home.sq_feet_in
           OR rival.work_minutes < home.work_minutes))
