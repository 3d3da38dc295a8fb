-- uses: usable_shapes
WITH features AS (
    SELECT *, list_transform(flatten(flatten(polygons)), lambda position: position[1]) AS longitudes,
        list_transform(flatten(flatten(polygons)), lambda position: position[2]) AS latitudes
    FROM flood_features LEFT JOIN usable_shapes USING (shape)
)
SELECT '1 in ' || return_period || ' chance flood' AS scenario,
    row_number() OVER (PARTITION BY return_period ORDER BY feature_id) - 1 AS feature_no, feature_id,
    polygons IS NOT NULL AS is_usable, len(polygons) AS polygons, len(longitudes) AS positions,
    list_min(longitudes) AS west, list_min(latitudes) AS south,
    list_max(longitudes) AS east, list_max(latitudes) AS north
FROM features
