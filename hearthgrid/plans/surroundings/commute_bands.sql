-- uses: current_listings, points_in_bands
SELECT feed, listing_id, place_name, commute_mode, lower(replace(commute_mode, ', ', '_')) AS mode_label,
    coalesce(string_agg(cutoff_time, ',' ORDER BY cutoff_time), '') AS cutoffs,
    coalesce('up_to_' || min(cutoff_time) || '_min', 'over_60_or_unknown') AS band
FROM current_listings
CROSS JOIN (SELECT DISTINCT place_name, commute_mode FROM isochrones)
LEFT JOIN (FROM points_in_bands WHERE cutoff_time BETWEEN 10 AND 60 AND cutoff_time % 5 = 0)
    USING (longitude, latitude, place_name, commute_mode)
GROUP BY ALL
