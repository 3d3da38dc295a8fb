-- Every edge of every usable shape, from its lower end to its upper end.
-- uses: usable_shapes
WITH parts AS (
    SELECT shape_no, unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS part FROM usable_shapes
), loops AS (
    SELECT shape_no, part, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM parts
), steps AS (
    SELECT shape_no, part, ring_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM loops
)
SELECT shape_no, part, ring_no, if(a[2] < b[2], a[1], b[1]) AS x1, least(a[2], b[2]) AS y1,
    if(a[2] < b[2], b[1], a[1]) AS x2, greatest(a[2], b[2]) AS y2
FROM steps
