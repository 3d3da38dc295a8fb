-- uses: points_in_bands, isochrone_table_load
WITH inside AS (
    SELECT place_name, commute_mode, cutoff_time, list([longitude, latitude]) AS found
    FROM points_in_bands SEMI JOIN rental_listings USING (longitude, latitude)
    GROUP BY ALL
), steps AS (
    SELECT place_name, commute_mode, cutoff_time, lead(cutoff_time) OVER outwards AS next_cutoff,
        coalesce(found, []) AS here, coalesce(lead(found) OVER outwards, []) AS there
    FROM isochrone_table_load LEFT JOIN inside USING (place_name, commute_mode, cutoff_time)
    WINDOW outwards AS (PARTITION BY place_name, commute_mode ORDER BY cutoff_time)
)
SELECT * EXCLUDE (here, there), len(here) AS locations_inside,
    len(here) - len(list_intersect(here, there)) AS locations_lost,
    len(there) - len(list_intersect(here, there)) AS locations_gained
FROM steps
WHERE next_cutoff IS NOT NULL
