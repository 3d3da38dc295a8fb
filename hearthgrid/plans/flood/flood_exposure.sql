-- uses: sale_current_load, flooded_points
WITH risks AS (
    SELECT coalesce(translate(postal_code[:3], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                    'unknown') AS district,
        coalesce(risk, 'Outside flood map') AS flood_risk, count(*) AS listings,
        coalesce(sum(price), 0) AS total_price,
        sum(price) FILTER (price > 0 AND sq_feet_in > 0)
            / sum(sq_feet_in) FILTER (price > 0 AND sq_feet_in > 0) AS price_per_sq_foot
    FROM sale_current_load LEFT JOIN flooded_points USING (longitude, latitude)
    GROUP BY ALL
)
SELECT district, flood_risk, listings, listings / sum(listings) OVER (PARTITION BY district) AS share,
    total_price, price_per_sq_foot, price_per_sq_foot / dry AS ratio_to_outside
FROM risks
LEFT JOIN (SELECT district, price_per_sq_foot AS dry FROM risks WHERE flood_risk = 'Outside flood map')
    USING (district)
