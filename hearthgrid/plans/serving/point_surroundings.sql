-- For every listing point: the commute flags that hold, its band on each route, its store and its flood risk.
-- uses: points_in_bands, closest_stores, flooded_points
WITH routes AS (
    SELECT longitude, latitude, place_name || '_' || lower(replace(commute_mode, ', ', '_')) AS route,
        list(cutoff_time) AS cutoffs
    FROM points_in_bands
    WHERE cutoff_time BETWEEN 10 AND 60 AND cutoff_time % 5 = 0
      AND commute_mode IN ('CAR', 'WALK', 'WALK, TRANSIT')
    GROUP BY ALL
), commutes AS (
    SELECT longitude, latitude, flatten(list(list_transform(cutoffs, lambda n: route || '_' || n))) AS flags,
        map_from_entries(list((route, 'up_to_' || list_min(cutoffs) || '_min'))) AS bands
    FROM routes GROUP BY ALL
), points AS (
    SELECT longitude, latitude FROM sale_records UNION SELECT longitude, latitude FROM rental_listings
    UNION SELECT NULL, NULL
)
SELECT [longitude, latitude] AS point, coalesce(flags, []) AS flags,
    coalesce(bands['downtown_car'], 'over_60_or_unknown') AS downtown_car_time,
    coalesce(bands['downtown_walk'], 'over_60_or_unknown') AS downtown_walk_time,
    coalesce(bands['downtown_walk_transit'], 'over_60_or_unknown') AS downtown_walk_transit_time,
    coalesce(bands['work_car'], 'over_60_or_unknown') AS work_car_time,
    coalesce(bands['relative_a_car'], 'over_60_or_unknown') AS relative_a_car_time,
    coalesce(bands['highway_car'], 'over_60_or_unknown') AS highway_car_time,
    coalesce(bands['relative_b_car'], 'over_60_or_unknown') AS relative_b_car_time,
    name AS grocery_store_name, metres AS m_to_grocery, coalesce(risk, 'Outside flood map') AS flood_risk
FROM points
LEFT JOIN commutes USING (longitude, latitude)
LEFT JOIN closest_stores USING (longitude, latitude)
LEFT JOIN flooded_points USING (longitude, latitude)
