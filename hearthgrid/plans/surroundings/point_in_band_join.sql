-- uses: points_in_bands
SELECT id, place_name, commute_mode, cutoff_time, count(DISTINCT scrape_day) AS days_inside
FROM rental_listings JOIN points_in_bands USING (longitude, latitude)
WHERE id IS NOT NULL
GROUP BY ALL
