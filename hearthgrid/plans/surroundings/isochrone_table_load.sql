-- uses: usable_shapes
WITH shapes AS (
    SELECT DISTINCT place_name, commute_mode, cutoff_time, polygons AS parts,
        list_transform(flatten(flatten(polygons)), lambda spot: spot[1]) AS xs,
        list_transform(flatten(flatten(polygons)), lambda spot: spot[2]) AS ys
    FROM isochrones JOIN usable_shapes USING (shape)
)
SELECT place_name, commute_mode, cutoff_time, count(*) AS shapes, sum(len(parts))::BIGINT AS polygons,
    sum(len(flatten(parts)) - len(parts))::BIGINT AS holes, sum(len(xs))::BIGINT AS positions,
    min(list_min(xs)) AS west, min(list_min(ys)) AS south, max(list_max(xs)) AS east, max(list_max(ys)) AS north
FROM shapes
GROUP BY ALL
