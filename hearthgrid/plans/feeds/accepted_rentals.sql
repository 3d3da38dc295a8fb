-- The rentals that may be served, on every day.
-- uses: checked_rentals, rental_loads
SELECT * EXCLUDE (reasons) REPLACE (
        if(abs(longitude) <= 180 AND abs(latitude) <= 90, longitude, NULL) AS longitude,
        if(abs(longitude) <= 180 AND abs(latitude) <= 90, latitude, NULL) AS latitude),
    round_even(baths, 0)::INT AS bathrooms
FROM checked_rentals JOIN rental_loads ON scrape_dt = scrape_day
WHERE reasons = ''
