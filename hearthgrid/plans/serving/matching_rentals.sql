-- The clean rental records, copies included, that pass the rental search, with their surroundings.
-- uses: clean_rentals, point_surroundings
SELECT *
FROM clean_rentals JOIN point_surroundings ON [longitude, latitude] = point
WHERE price BETWEEN 1900 AND 3500 AND bedrooms + if(den, 1, 0) >= 3 AND round_even(baths, 0) >= 2
  AND flags @> ['work_car_30', 'relative_a_car_40', 'downtown_walk_transit_40']
  AND NOT rented AND dogs AND smoking = 'Non-Smoking' AND garage_size <> 'street parking'
