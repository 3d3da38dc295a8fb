-- uses: rental_records
SELECT id, scrape_day, outcome <> 'filtered' AS is_home_on_offer, 'https://rental.example' || link AS link,
    rented IS DISTINCT FROM 'Not-Rented' AS rented, included[1] AS electricity, included[2] AS water,
    included[3] AS heat, included[4] AS internet, included[5] AS cable, included[6] AS util_check_listing
FROM rental_records
