-- uses: isochrone_table_load
SELECT as_of, place_name, commute_mode, cutoff_time, cutoff_time * 60 AS cutoff_sec,
    coordinate[1] AS latitude, coordinate[2] AS longitude, arrive_time,
    strftime(list_filter(list_transform(range(7, 14), lambda ahead: as_of + ahead::INT),
                         lambda day: (isodow(day) <= 5) = weekday)[1], '%m-%d-%Y') AS service_date,
    shapes IS NOT NULL AS is_loaded
FROM places
CROSS JOIN (SELECT unnest([DATE '2024-03-06', DATE '2024-03-10']) AS as_of)
CROSS JOIN (SELECT unnest(['CAR', 'WALK', 'BICYCLE', 'WALK, TRANSIT', 'WALK, BICYCLE, TRANSIT']) AS commute_mode)
CROSS JOIN (SELECT unnest(range(10, 61, 5))::INT AS cutoff_time)
LEFT JOIN isochrone_table_load USING (place_name, commute_mode, cutoff_time)
