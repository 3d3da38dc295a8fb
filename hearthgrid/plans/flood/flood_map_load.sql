-- uses: usable_shapes
WITH features AS (FROM flood_features LEFT JOIN usable_shapes USING (shape)),
parts AS (SELECT DISTINCT return_period, unnest(polygons) AS rings FROM features),
spots AS (SELECT return_period, unnest(flatten(rings)) AS spot FROM parts)
SELECT '1 in ' || return_period || ' chance flood' AS scenario, features, rejected,
    coalesce(polygons, 0) AS polygons, coalesce(holes, 0)::BIGINT AS holes, west, south, east, north
FROM (SELECT return_period, count(*) AS features, count(*) - count(shape_no) AS rejected FROM features GROUP BY 1)
LEFT JOIN (SELECT return_period, count(*) AS polygons, sum(len(rings) - 1) AS holes FROM parts GROUP BY 1)
    USING (return_period)
LEFT JOIN (SELECT return_period, min(spot[1]) AS west, min(spot[2]) AS south, max(spot[1]) AS east,
               max(spot[2]) AS north FROM spots GROUP BY 1) USING (return_period)
