-- uses: clean_rentals
SELECT DISTINCT * EXCLUDE (landed_at) FROM clean_rentals
