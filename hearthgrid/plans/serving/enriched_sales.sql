-- The accepted sales of every day with their surroundings, and the commuter search's tests that they fail.
-- uses: accepted_sales, point_surroundings
SELECT *, greatest(mls_insert_dt, price_change_dt) AS recency,
    parking LIKE '%Garage%' OR parking LIKE '%Underground%' AS has_covered_parking,
    list_filter([
        if(price BETWEEN 300000 AND 650000, NULL, 'price'),
        if(bedrooms >= 3, NULL, 'bedrooms'),
        if(bathrooms >= 2, NULL, 'bathrooms'),
        if(has_covered_parking, NULL, 'parking'),
        if(listing_type <> 'Mobile Home' AND listing_type <> 'Apartment', NULL, 'listing_type'),
        if('work_car_30' IN flags, NULL, 'work_car_30'),
        if('relative_a_car_40' IN flags, NULL, 'relative_a_car_40'),
        if('downtown_walk_transit_40' IN flags, NULL, 'downtown_walk_transit_40')
    ], lambda test: test IS NOT NULL) AS failed_tests
FROM accepted_sales JOIN point_surroundings ON [longitude, latitude] IS NOT DISTINCT FROM point
