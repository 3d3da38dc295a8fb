-- Each distinct usable GeoJSON text of the bands and the flood map, with its polygons.
WITH texts AS (
    SELECT shape, if(json_valid(shape), shape, NULL) AS geometry
    FROM (SELECT shape FROM isochrones UNION SELECT shape FROM flood_features)
), parsed AS (
    SELECT shape, CASE geometry ->> '$.type'
        WHEN 'MultiPolygon' THEN try_cast(geometry -> '$.coordinates' AS DOUBLE[][][][])
        WHEN 'Polygon' THEN [try_cast(geometry -> '$.coordinates' AS DOUBLE[][][])] END AS polygons
    FROM texts
)
SELECT shape, row_number() OVER (ORDER BY shape) AS shape_no, polygons
FROM parsed
WHERE list_bool_and(list_transform(polygons, lambda rings: coalesce(len(rings) > 0, false)))
  AND list_bool_and(list_transform(flatten(polygons), lambda ring: len(ring) >= 4 AND ring[1] = ring[-1]))
