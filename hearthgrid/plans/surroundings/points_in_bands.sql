-- Every listing point with every band that it is inside.
-- uses: covered_probes
SELECT longitude, latitude, place_name, commute_mode, cutoff_time
FROM covered_probes JOIN (SELECT * EXCLUDE (shape, polygons) FROM isochrones JOIN usable_shapes USING (shape))
USING (shape_no)
GROUP BY ALL
HAVING bit_or(probes) = 15
